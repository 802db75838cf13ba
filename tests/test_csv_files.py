"""Tests for reading CSV files. All malformed files are synthetic."""

import csv
import gzip
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from blotter.session import create_small_df, temporary_settings
from blotter.sources import csv_files
from blotter.sources.csv_files import open_csv, read_csv
from blotter.sources.csv_records import (
    MalformedRecordError,
    malformed,
    cast_records,
    filter_well_formed,
)
from blotter.sources.deliveries import parse_delivered_records
from blotter.sources.export_lines import extract_raw_records, write_csv_files
from tests.made_up import (
    BYTE_ORDER_MARK,
    HEADERS,
    make_csv_text,
    make_csv_line,
    csv_record,
    make_export_lines,
    incident,
    make_loaded_df,
    make_table_df,
    make_valid_export,
)
from tests.support import assert_same_rows

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def write(folder, **files):
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def assert_csv_matches_rows(spark, folder, rows, multiline=False):
    actual_df = read_csv(spark, folder, multiline)
    assert_same_rows(actual_df.collect(), make_loaded_df(spark, rows).collect())


@pytest.mark.parametrize("small_file_bytes", [csv_files.SMALL_FILE_BYTES, 300])
def test_maps_columns_by_header_per_file(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", small_file_bytes)
    rows = [incident(n, description='a "b", c\\') for n in range(4)]
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(make_csv_text(rows[3:]).encode())
    )
    folder = write(
        tmp_path,
        plain=make_csv_text(rows[:1]),
        reordered=BYTE_ORDER_MARK
        + make_csv_text(rows[1:2], ["Note", *HEADERS[::-1]], "\r\n"),
        spaced="\n\r\n" + make_csv_text(rows[2:3], line_end="\n\n"),
        header_only=make_csv_text([]),
        empty="",
    )
    assert_csv_matches_rows(spark, folder, rows)


def test_header_detection_stops_at_first_line_of_each_file(spark, tmp_path):
    rows = make_valid_export(15_000)
    folder = write(
        tmp_path,
        plain=make_csv_text(rows),
        reordered=make_csv_text(rows, HEADERS[::-1]),
    )
    candidates_df = csv_files._find_header_candidates(
        csv_files._read_lines(spark, folder)
    )
    assert candidates_df.count() == 2
    assert {row.line for row in candidates_df.collect()} == {
        make_csv_line(HEADERS),
        make_csv_line(HEADERS[::-1]),
    }


@pytest.mark.parametrize("small_file_bytes", [csv_files.SMALL_FILE_BYTES, 0])
@pytest.mark.parametrize(
    "splits", [SMALL_PARTITION_CONF, {"spark.sql.files.maxPartitionNum": "1"}]
)
def test_reads_edge_case_files_regardless_of_size_and_partitioning(
    spark, tmp_path, monkeypatch, small_file_bytes, splits
):
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", small_file_bytes)
    rows = [
        incident(1),
        incident(1),
        incident(1, block=None),
        incident(2, district=None),
    ]
    folder = write(
        tmp_path,
        concatenated=make_csv_text(rows) * 2,
        late_header="\r\n" * 1000 + make_csv_text(rows, HEADERS[::-1], "\r\n"),
        header_only=make_csv_text([]),
        blank="\n\r\n",
        empty="",
    )
    with temporary_settings(spark, splits):
        assert_csv_matches_rows(spark, folder, rows * 3)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_partition_boundaries(spark, tmp_path, line_end):
    texts = ["plain", "a\nb", '"\r\n\r\n"', "\n" * 900]
    texts += [f"x\n{make_csv_line(HEADERS)}\ny", '"a",\n"b",\n']
    rows = [
        incident(n, block=texts[n % 4], description=texts[n % 6]) for n in range(36)
    ]
    folder = write(
        tmp_path, spanning=make_csv_text(rows, [*HEADERS, "two\nlines"], line_end)
    )
    with temporary_settings(spark, SMALL_PARTITION_CONF):
        assert spark.read.text(folder).rdd.getNumPartitions() > 20
        assert_csv_matches_rows(spark, folder, rows, multiline=True)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text('a é😀"\\,\r\n\t')] * 3), min_size=25, max_size=25),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_text_round_trips_through_file_and_delivery_readers(
    spark, tmp_path_factory, rows, quoting
):
    text = io.StringIO()
    csv.writer(text, quoting=quoting).writerows(
        [("Description", "Block", "IUCR"), *rows]
    )
    folder = write(tmp_path_factory.mktemp("csv"), texts=text.getvalue())
    delivery_df = create_small_df(
        spark, [(1, text.getvalue())], "delivery_id bigint, file_text string"
    )
    file_records_df = cast_records(open_csv(spark, folder, multiline=True).records)
    for typed_df in (file_records_df, parse_delivered_records(delivery_df)):
        actual_df = typed_df.select("description", "block", "iucr").fillna("")
        assert_same_rows(actual_df.collect(), rows)


def test_unescaped_quote_is_literal_even_next_to_multiline_field(spark, tmp_path):
    rows = [incident(n) for n in range(40)]
    rows[3]["description"] = rows[20]["block"] = "12@ KNIFE"
    rows[20]["description"] = rows[35]["block"] = "a\nb"
    folder = write(tmp_path, both=make_csv_text(rows).replace("@", '"'))
    rows[3]["description"] = rows[20]["block"] = '12" KNIFE'
    assert_csv_matches_rows(spark, folder, rows, multiline=True)


@pytest.mark.parametrize("multiline", [False, True])
def test_unclosed_quote_marks_only_its_line_as_malformed(spark, tmp_path, multiline):
    def make_malformed_csv(location):
        records = (csv_record(incident(n, location_text=location)) for n in range(20))
        return "\n".join([make_csv_line(HEADERS), '0,"never closed', *records])

    folder = write(
        tmp_path,
        with_later_quotes=make_malformed_csv("(41.75, -87.75)"),
        without=make_malformed_csv("here"),
    )
    typed_df = cast_records(open_csv(spark, folder, multiline).records)
    assert (
        malformed(typed_df).collect() == [('0,"never closed', "field_count", None)] * 2
    )
    assert filter_well_formed(typed_df).count() == 40


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (make_csv_text([incident(1, arrest=None)]), "missing_value in column Arrest"),
        (
            make_csv_text([incident(1, district="x")]),
            "unreadable_value in column District",
        ),
        (
            make_csv_text([incident(1, occurred_at="02/30/2020 01:00:00 AM")]),
            "in column Date",
        ),
        (
            make_csv_text([incident(1)], HEADERS[:11]),
            "missing_column in column District",
        ),
        (make_csv_text([], HEADERS[1:]), "missing_column in column ID"),
        (make_csv_text([incident(1)]) + "1,2\n", "field_count"),
    ],
)
def test_strict_read_raises_error_with_column_name(spark, tmp_path, text, message):
    with pytest.raises(MalformedRecordError, match=message):
        read_csv(spark, write(tmp_path, good=make_csv_text([incident(2)]), bad=text))


def test_meridiem_can_be_ignored(spark, tmp_path):
    folder = write(tmp_path, afternoon=make_csv_text([incident(1)]))
    assert read_csv(spark, folder).first().occurred_at.hour == 13
    assert read_csv(spark, folder, ignore_meridiem=True).first().occurred_at.hour == 1


def test_large_export_is_split_into_part_files_with_headers(spark, tmp_path):
    rows = [incident(n) for n in range(25)]
    lines = make_export_lines([make_csv_line(HEADERS), *map(csv_record, rows)])
    write_csv_files(
        make_table_df(spark, "extract_lines", lines), str(tmp_path), lines_per_file=10
    )
    assert len(list(tmp_path.glob("*/*/part-*"))) == 3
    assert_csv_matches_rows(spark, str(tmp_path), rows)


def test_missing_header_falls_back_to_published_column_order(spark, tmp_path, caplog):
    rows = [incident(1), incident(2)]
    lines_df = make_table_df(
        spark, "extract_lines", make_export_lines(make_csv_text(rows).splitlines())[1:]
    )
    write_csv_files(lines_df, str(tmp_path))
    assert_csv_matches_rows(spark, str(tmp_path), rows)
    assert filter_well_formed(cast_records(extract_raw_records(lines_df))).count() == 2
    assert caplog.text.count("has no header") == 2
