"""Test dataset builders. All records, including the corrupted ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.preset import KNOWN_TYPES
from blotter.schema import FIELDS, INCIDENT_SCHEMA, LOADED_COLUMNS
from blotter.session import create_small_df
from blotter.sources.dataset import TABLE_SCHEMAS

NAN = float("nan")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
HEADERS = [field.header for field in FIELDS]

# 02:30 on this date falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2020, 3, 8, 2, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_VERTICES_TYPE = pa.list_(pa.struct({"x": pa.int64(), "y": pa.int64()}))
_EDGE_CASE_STRINGS = (
    "",
    " ",
    "NA",
    "  padded\t",
    f"{NO_BREAK_SPACE}café ÑANDÚ路口x",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "two\nlines",
    'three\r\n\r\n"lines"\n',
    "lone\rreturn",
    "OWNER'S 012XX non-stop (a/b)",
    "long " * 2000,
)


def incident(incident_id, **changes):
    """Build a valid incident with all 22 columns, overriding defaults with ``changes``."""
    return {
        "incident_id": incident_id,
        "case_number": f"C{incident_id}",
        "occurred_at": datetime(2020, 3, 5, 13, 30),
        "block": "001XX N MAIN ST",
        "iucr": "0110",
        "primary_type": "THEFT",
        "description": "SIMPLE",
        "location_description": "STREET",
        "arrest": False,
        "domestic": False,
        "beat": 111,
        "district": 1,
        "ward": 2,
        "community_area": 3,
        "fbi_code": "06",
        "x_coordinate": 1_150_000,
        "y_coordinate": 1_900_000,
        "incident_year": 2020,
        "updated_on": datetime(2020, 3, 12, 15, 40),
        "latitude": 41.75,
        "longitude": -87.75,
        "location_text": "(41.75, -87.75)",
    } | changes


def update(update_id, incident_id, **changes):
    """Build a change feed message."""
    metadata = {
        "update_id": update_id,
        "received_at": datetime(2026, 1, 15),
        "withdrawn": False,
    }
    return metadata | incident(incident_id, updated_on=datetime(2026, 1, 14)) | changes


def make_incident_df(spark, rows):
    return create_small_df(spark, [row.values() for row in rows], INCIDENT_SCHEMA)


def make_loaded_df(spark, rows):
    return make_incident_df(spark, rows).select(*LOADED_COLUMNS)


def make_table_df(spark, table_name, rows):
    return create_small_df(
        spark, [row.values() for row in rows], TABLE_SCHEMAS[table_name]
    )


def make_csv_line(values):
    """Format values as one CSV record, quoting where necessary."""
    texts = map(_format_value, values)
    special = set(',"\r\n')
    return ",".join(
        '"' + t.replace('"', '""') + '"' if special & set(t) else t for t in texts
    )


def csv_record(row, headers=HEADERS):
    """Format an incident as a CSV record in the given header order."""
    by_header = {field.header: row[field.name] for field in FIELDS}
    return make_csv_line(by_header.get(header, "extra") for header in headers)


def make_csv_text(rows, headers=HEADERS, line_end="\n"):
    lines = [make_csv_line(headers), *(csv_record(row, headers) for row in rows)]
    return line_end.join(lines) + line_end


def make_export_lines(*files):
    """Build ``extract_lines`` table rows from files given as lists of lines."""
    numbered = [
        (f, n, line) for f, lines in enumerate(files) for n, line in enumerate(lines, 1)
    ]
    return [
        {"line_id": line_id, "file_id": file_id, "line_no": line_no, "line_text": text}
        for line_id, (file_id, line_no, text) in enumerate(numbered)
    ]


def make_valid_export(size=200):
    """Build incidents that pass every data quality rule."""
    return [
        incident(n, primary_type=KNOWN_TYPES[n % len(KNOWN_TYPES)], arrest=n % 3 == 0)
        for n in range(size)
    ]


def make_log_line(time, message, **fields):
    return json.dumps(
        {"time": f"{time:%Y-%m-%d %H:%M:%S}", "message": message} | fields
    )


def write_table(path, table_name, rows):
    if table_name == "beat_areas":
        schema = pa.schema(
            {"beat": pa.int64(), "district": pa.int16(), "corners": _VERTICES_TYPE}
        )
    else:
        columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
        schema = pa.schema(
            {column: _ARROW_TYPES[sql_type] for column, sql_type in columns}
        )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_dataset(folder, **tables):
    """Write a dataset folder. Omitted tables are empty, except for ``known_types``."""
    tables.setdefault("known_types", [{"primary_type": name} for name in KNOWN_TYPES])
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_edge_case_dataset(folder, seed=7):
    """Write a small dataset with collisions, boundary values, nulls and duplicates."""
    rng = random.Random(seed)
    ids = rng.sample([*range(1, 2000), *range(2**31, 2**31 + 100)], 1200)
    incidents = [_generate_edge_case_incident(rng, incident_id) for incident_id in ids]
    codes = zip(("0110", "0610", "031A"), ("THEFT", "BURGLARY", "ROBBERY"))
    return write_dataset(
        folder,
        incidents=_shuffle_with_duplicates(rng, incidents),
        incident_updates=_shuffle_with_duplicates(
            rng, _generate_edge_case_updates(rng, ids)
        ),
        extract_lines=_generate_edge_case_export(rng, incidents),
        delivery_files=_generate_edge_case_deliveries(rng, incidents),
        run_log=_shuffle_with_duplicates(rng, _generate_edge_case_log(rng)),
        offense_codes=[
            {"iucr": code, "primary_type": name, "description": "-", "fbi_code": "06"}
            for code, name in codes
        ],
        beat_areas=_generate_edge_case_beats(),
    )


def _format_value(value):
    if value is None:
        return ""
    return (
        f"{value:%m/%d/%Y %I:%M:%S %p}" if isinstance(value, datetime) else str(value)
    )


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _generate_edge_case_incident(rng, incident_id, null_rate=0.02):
    def sample(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.1 else typical_values)

    november_times = (datetime(year, 11, 7, 1, 30) for year in (2019, 2021, 2024, 2025))
    base_time = rng.choice([DST_GAP_TIMESTAMP, *november_times])
    time = base_time + timedelta(
        days=rng.choice([0, 0, 1, 2, 7, 14, 45]),
        minutes=rng.choice([0, 0, 30, -30, 60, 690]),
        microseconds=sample([0], [1, 1_000_000]),
    )
    dirty_types = ["Theft", " THEFT", f"CRIMINAL{NO_BREAK_SPACE} DAMAGE"]
    dirty_types += ["THÉFT", "ARSN", "UNHEARD", ""]
    row = incident(
        incident_id,
        case_number=sample(
            [f"C{incident_id}"], ["C1", "c1", "", f"C{rng.randrange(60)}"]
        ),
        occurred_at=time,
        block=sample(
            ["BUSY ST", "BUSY ST", f"{rng.randrange(12)} SIDE ST"], _EDGE_CASE_STRINGS
        ),
        iucr=sample(["0110", "0610", "031A"], ["110", "31A", "06100", ""]),
        primary_type=sample(
            ["THEFT", "BURGLARY", "BURGLARY", "ROBBERY", "GAMBLING"], dirty_types
        ),
        description=sample(["SIMPLE"], _EDGE_CASE_STRINGS),
        location_description=sample(["STREET", "FLAT"], _EDGE_CASE_STRINGS),
        domestic=rng.random() < 0.2,
        beat=sample([111, 112, 113, 211], range(900, 910)),
        district=sample([1, 2], [0, 31, 32767]),
        x_coordinate=sample(
            range(0, 7300, 120), [1000, 1001, 6991, 6992, -1, -500, 4 * 10**9]
        ),
        y_coordinate=sample([0, 480, 600, 1000], [-480, 1, 2000]),
        incident_year=sample([time.year], [2016, 2020]),
        updated_on=sample(
            [time + timedelta(3)], [time - timedelta(1), datetime(2026, 2, 1)]
        ),
        latitude=sample([41.75, 41.8], [41.6, 42.1, 41.5999, 42.1001, NAN, 0.0]),
        longitude=sample(
            [-87.75, -87.7], [-87.5, -87.9, 87.7, -87.9001, NAN, -87.4999]
        ),
        location_text=sample(
            ["(41.75, -87.75)"], ["(41.8, 87.7)", "41.7, -87.7", "(a, b)", ""]
        ),
    )
    row["arrest"] = rng.random() < (0.8 if row["primary_type"] == "GAMBLING" else 0.2)
    null_fields = {
        f.name: None for f in FIELDS if not f.required and rng.random() < null_rate
    }
    return row | null_fields


def _generate_edge_case_updates(rng, ids):
    updated_ids = [*ids[:60], *range(5000, 5200), *ids[:1] * 100]
    messages = []
    for update_id in range(0, 700_000, 1000):
        received_at = datetime(2026, 1, 1) + timedelta(hours=6 * (update_id // 1900))
        message = _generate_edge_case_incident(rng, rng.choice(updated_ids))
        delay = timedelta(
            days=rng.choice([0, 1, 3, 30, -1, 36500]), seconds=rng.choice([0, 0, 1])
        )
        update_times = [
            None,
            received_at,
            received_at,
            datetime(2026, 2, 1),
            datetime(2010, 1, 1),
        ]
        message["updated_on"] = rng.choice(update_times)
        message["occurred_at"] = rng.choice(
            [received_at - delay] * 4 + [message["occurred_at"]]
        )
        metadata = {
            "update_id": update_id,
            "received_at": received_at,
            "withdrawn": rng.random() < 0.15,
        }
        messages.append(metadata | message)
    return messages


def _make_csv_compatible(row):
    """Make the x and y coordinates non-negative, as CSV records require."""
    return row | {
        name: row[name] and abs(row[name]) for name in ("x_coordinate", "y_coordinate")
    }


def _generate_edge_case_export(rng, incidents):
    """Generate a well-formed export that passes validation, with mixed column layouts."""
    existing = [_make_csv_compatible(row) for row in incidents[:150]]
    updated = [row | {"block": "MOVED ST", "district": None} for row in existing[:10]]
    reformatted = [
        row | {"district": "001", "domestic": "TRUE", "ward": "x"}
        for row in existing[10:20]
    ]
    added = [
        row | {"incident_id": 9000 + row["incident_id"]}
        for row in make_valid_export(2500)
    ]
    rows = _shuffle_with_duplicates(rng, added + existing + updated + reformatted)
    reordered = [*reversed(HEADERS), "Note"]
    return make_export_lines(
        [make_csv_line(HEADERS), *map(csv_record, rows[:1000]), ""],
        [
            BYTE_ORDER_MARK + make_csv_line(reordered),
            *(csv_record(r, reordered) for r in rows[1000:]),
        ],
        [make_csv_line(HEADERS)],
    )


def _generate_edge_case_deliveries(rng, incidents):
    layouts = [HEADERS] * 8 + [
        HEADERS[::-1],
        [*HEADERS, "ID", "id ", "Région", "two\nlines"],
        [name for name in HEADERS if name not in ("Block", "Year")],
        [f" {name}" if name == "Date" else name for name in HEADERS],
    ]
    edge_cases = {
        "incident_id": ["", "-5", "1.0", " 7", "9" * 19, "0" * 30 + "8"],
        "occurred_at": [
            "02/30/2020 01:00:00 AM",
            "3/8/2020 2:30:00 AM",
            "03/05/2020 13:30:00 PM",
            "03/05/2020 00:30:00 AM",
            "2020-03-05",
            "01/01/1926 12:00:00 AM",
            "04/01/2026 12:00:00 AM",
            "04/01/2026 12:00:01 AM",
            "N/A",
        ],
        "arrest": ["yes", "1", "tRuE", "null"],
        "district": ["32768", "+1", "#N/A N/A", "011"],
        "latitude": ["4.175e1", "41,75", "inf", "-87.75", "42", "1.#IND"],
        "primary_type": ["UNHEARD", "None"],
    }

    def generate_record(headers):
        row = incident(
            rng.choice(
                [rng.choice(incidents)["incident_id"], rng.randrange(7000, 7100)]
            )
        )
        row["description"] = rng.choice(
            [f"NOTE {rng.random()}"] * 30 + list(_EDGE_CASE_STRINGS)
        )
        for column in rng.sample(list(edge_cases), rng.choice([0, 0, 0, 0, 0, 1, 2])):
            row[column] = rng.choice(edge_cases[column])
        complete = csv_record(row, headers)
        truncated = csv_record(row, headers[:7])
        return rng.choice([complete] * 30 + [truncated, complete + ",", "", " "])

    texts = ["", BYTE_ORDER_MARK, "\r\n\n", make_csv_line(HEADERS)]
    texts.append(BYTE_ORDER_MARK + "\n" + make_csv_text([]))
    for _ in range(250):
        headers, line_end = rng.choice(layouts), rng.choice(["\n", "\r\n"])
        lines = [
            make_csv_line(headers),
            *(generate_record(headers) for _ in range(rng.choice([1, 1, 2, 4]))),
        ]
        prefix = rng.choice(["", BYTE_ORDER_MARK, line_end])
        suffix = rng.choice(["", line_end])
        texts.append(prefix + line_end.join(lines) + suffix)
    return [
        {
            "delivery_id": delivery_id,
            "file_name": "desk.csv",
            "received_at": datetime(2026, 2, rng.randint(1, 3)),
            "file_text": text,
        }
        for delivery_id, text in enumerate(_shuffle_with_duplicates(rng, texts))
    ]


def _generate_edge_case_log(rng):
    stages = ("Validation", "Transformation", "Export", "Summary tables export")
    details = [
        {"result": "exported", "nulls_dropped": "0012", "duplicates_dropped": "9" * 20},
        {"result": "skipped, found", "nulls_dropped": 5, "columns_standardized": "-1"},
        {"error": 'dé\n"lai"', "result": 7},
        {"error": "", "nulls_dropped": "13", "duplicates_dropped": "0"},
        {"nulls_dropped": "0", "duplicates_dropped": str(2**63 - 1)},
        ["result"],
        None,
    ]
    log_times = dict.fromkeys(range(3), DST_GAP_TIMESTAMP - timedelta(hours=1))
    lines = []
    for _ in range(120):
        log_id = rng.choice([0, 0, 1, 2])
        for stage in stages[: rng.choice([1, 3, 4, 4, 4])]:
            for event in (
                "started",
                rng.choice(["complete"] * 12 + ["failed", "completed"]),
            ):
                log_times[log_id] += timedelta(
                    seconds=rng.choice([0, 1, 5, 300, 600, 601, -2])
                )
                line = make_log_line(
                    log_times[log_id],
                    f"{stage} {event}",
                    segment=rng.choice(["export", 3]),
                    level=rng.choice(["INFO", None, {"a": 1}]),
                    duration_seconds=rng.choice(
                        [rng.random(), 2, 2, 1e-7, -1.5, "3", None, True]
                    ),
                    details=rng.choice(details),
                )
                malformed = [
                    None,
                    "",
                    "Killed",
                    line[:-1],
                    line + " x",
                    line * 2,
                    f"[{line}]",
                ]
                malformed += [f"{line},{line}", line.replace("2020-03", "2020-13")]
                malformed += [
                    line.replace('"', "'"),
                    make_log_line(log_times[log_id], 5),
                ]
                lines.append(
                    (log_id, rng.choice(malformed) if rng.random() < 0.08 else line)
                )
    return [
        {"line_id": 1000 * index, "log_id": log_id, "line_text": text}
        for index, (log_id, text) in enumerate(lines)
    ]


def _generate_edge_case_beats():
    polygons = {
        112: [(0, 0), (1200, 0), (1200, 1000), (600, 480), (0, 1000)],
        111: [(1200, 0), (1200, 1000), (2400, 1000), (2400, 0)],
        113: [(2000, -600), (4800, 1200), (4800, -600), (2000, 1200)],
        211: [(-600, -600), (600, 600), (-600, 600)],
        212: [(5000, 0), (7000, 0)],
        213: [(5000, 0), (7000, 0), None, (7000, 1000)],
        214: [(5000, 0), (7000, 0), (7000, None), (5000, 1000)],
        215: [],
    }
    return [
        {
            "beat": beat,
            "district": beat // 100,
            "corners": [vertex and dict(zip("xy", vertex)) for vertex in vertices],
        }
        for beat, vertices in polygons.items()
    ]
