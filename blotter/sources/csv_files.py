"""Read CSV exports, resolving each file's columns from its own header.

Files of any size are read in parallel splits. By default each line is one record, so a malformed
line never affects another. Quoted fields that contain line breaks require ``multiline``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_text import is_quote_continuation, ends_inside_quotes
from blotter.operators.joins import lookup
from blotter.operators.ordered import (
    RunningAggregate,
    id_slice,
    max_before,
    sum_before,
    with_running_aggregates,
)
from blotter.schema import LOADED_COLUMNS, LOADED_FIELDS
from blotter.session import take_first_row_per_partition, temporary_settings
from blotter.sources.csv_records import (
    PARSE_ERROR_REASONS,
    ParseErrorReason,
    MalformedRecordError,
    parse_header_layout,
    cast_records,
)
from blotter.workspace import materialize, materialize_with_metrics

# Files above this size are read only as far as the header. Smaller files share a task, because
# scanning one in full is cheaper than launching a task for it.
SMALL_FILE_BYTES = 1024 * 1024
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


class CsvFiles(NamedTuple):
    """Raw CSV records, and the loaded columns that are missing from at least one header."""

    records: DataFrame
    absent_columns: list[str]


def open_csv(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = False
) -> CsvFiles:
    """Read raw records from a file, folder, glob or list of files, tagged with their ``file``.

    Exact repeats of a file's header line, as in concatenated exports, are skipped. With
    ``multiline``, quoted fields may span lines, at the cost of a few passes over the affected
    files. An unterminated quote still corrupts only its own line.
    """
    lines = _read_lines(spark, paths)
    if multiline:
        lines = materialize(_join_continued_lines(lines.drop("file_size")))
    headers_df, stats = _describe_files(
        lines if multiline else _find_header_candidates(lines)
    )

    lines = lines.where(_has_content())
    if stats["lowest_header"] == stats["highest_header"]:
        header = F.lit(stats["lowest_header"]).cast("string")
        layout = F.struct(
            F.lit(stats["width"]).cast("int").alias("width"),
            F.array(*(F.lit(stats[name]).cast("int") for name in LOADED_COLUMNS)).alias(
                "indexes"
            ),
            F.lit(stats["fault"]).cast("int").alias("fault"),
        )
        with_header_df = lines.withColumns({"header": header, "layout": layout})
    else:
        with_header_df = lookup(lines, headers_df, ["file"], spread_by="line")

    records = with_header_df.where(F.col("line") != F.col("header")).select(
        "file", _strip_line_ending("line").alias("record"), "layout"
    )
    return CsvFiles(records, [name for name in LOADED_COLUMNS if stats[name] == -1])


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    multiline: bool = False,
    ignore_meridiem: bool = False,
) -> DataFrame:
    """Read an export in strict mode and return the 17 loaded columns, cast to their types.

    Validates eagerly and raises :class:`MalformedRecordError` with the offending column. For a
    permissive read, pass the records from :func:`open_csv` to ``cast_records``.
    """
    export = open_csv(spark, paths, multiline)
    records = cast_records(export.records, ignore_meridiem).select(
        *LOADED_COLUMNS, "fault"
    )
    typed_df, error_metrics = materialize_with_metrics(records, **build_error_metrics())
    require_well_formed(**error_metrics)
    for field in LOADED_FIELDS:
        if field.name in export.absent_columns:
            raise MalformedRecordError(
                ParseErrorReason("missing_column", field.header), records=0
            )
    return typed_df.drop("fault")


def build_error_metrics() -> dict[str, Column]:
    """Build the parse error aggregates whose results are passed to :func:`require_well_formed`."""
    return {"first_fault": F.min("fault"), "malformed_records": F.count("fault")}


def require_well_formed(first_fault: int | None, malformed_records: int) -> None:
    """Raise :class:`MalformedRecordError` if any record was malformed."""
    if malformed_records:
        raise MalformedRecordError(PARSE_ERROR_REASONS[first_fault], malformed_records)


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read lines, keeping any trailing CR. ``split`` and ``line_id`` give the order in a file."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("split"),
        _line_id(),
        F.col("value").alias("line"),
    )


def _line_id() -> Column:
    return F.monotonically_increasing_id().alias("line_id")


def _has_content() -> Column:
    return ~F.col("line").isin("", "\r")


def _strip_line_ending(column: str) -> Column:
    line = F.col(column)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _find_header_candidates(lines: DataFrame) -> DataFrame:
    """Return candidate lines that include every header, without fully scanning large files."""
    is_large = F.col("file_size") > SMALL_FILE_BYTES
    large_files = lines.withColumn("line_id", F.lit(0)).where(is_large & _has_content())
    if not large_files.rdd.getNumPartitions():
        return lines
    with temporary_settings(lines.sparkSession, _ONE_TASK_PER_FILE):
        headers = take_first_row_per_partition(large_files)
    small_files = lines.drop("line_id").where(~is_large).select("*", _line_id())
    return (
        small_files.unionByName(headers)
        if small_files.rdd.getNumPartitions()
        else headers
    )


def _describe_files(lines: DataFrame) -> tuple[DataFrame, dict]:
    """Return each file's header and layout, along with header statistics across all files."""
    headers_df = (
        lines.where(_has_content())
        .groupBy("file")
        .agg(F.min_by("line", F.struct("split", "line_id")).alias("header"))
        .withColumn("layout", parse_header_layout(_strip_line_ending("header")))
    )
    return materialize_with_metrics(
        headers_df,
        lowest_header=F.min("header"),
        highest_header=F.max("header"),
        width=F.min("layout.width"),
        fault=F.min("layout.fault"),
        **{
            name: F.expr(f"min(layout.indexes[{i}])")
            for i, name in enumerate(LOADED_COLUMNS)
        },
    )


def _join_continued_lines(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row if its quotes are properly closed."""
    flagged, metrics = materialize_with_metrics(
        lines.withColumn("opens", ends_inside_quotes(F.col("line"))),
        openings=F.count_if("opens"),
    )
    if not metrics["openings"]:
        return flagged.drop("opens")
    multiline_files = (
        flagged.where("opens")
        .select("file", F.lit(True).alias("spans_lines"))
        .distinct()
    )
    flagged = lookup(flagged, multiline_files, ["file"], spread_by="line_id")
    numbered = _assign_record_numbers(flagged.where("spans_lines"))

    is_fragment = F.col("opens") | F.col("continues")
    parts = F.col("pieces")
    last_lines = numbered.where("continues AND NOT stays")
    closed_records = last_lines.select("file", "record", F.lit(True).alias("closed"))
    merged = (
        lookup(
            numbered.where(is_fragment),
            closed_records,
            ["file", "record"],
            spread_by="line_id",
        )
        .groupBy("file", "record", F.when(F.isnull("closed"), F.col("line_id")))
        .agg(
            F.sort_array(F.collect_list(F.struct("split", "line_id", "line"))).alias(
                "pieces"
            )
        )
        .select(
            "file",
            parts[0]["split"],
            parts[0]["line_id"],
            F.array_join("pieces.line", "\n"),
        )
    )
    single_lines = numbered.where(~is_fragment).select(*lines.columns)
    return (
        flagged.where(F.isnull("spans_lines"))
        .select(*lines.columns)
        .union(single_lines)
        .union(merged)
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``record`` number and whether it ``continues`` an open quoted field.

    ``opens`` and ``stays`` indicate whether a line ends inside quotes when it starts outside or
    inside them, respectively. If they agree, the line resets the quote state to a known value;
    otherwise it preserves or toggles the state. The state can thus be derived from the last reset
    and a running toggle count, so no task has to scan a file sequentially.
    """

    def add_running_aggs(df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        slice_key = F.struct("split", id_slice("line_id").alias("ids"))
        return with_running_aggregates(
            materialize(df), ["file"], ["split", "line_id"], slice_key, **aggs
        )

    opens = F.col("opens")
    stays = F.col("stays")
    can_continue = is_quote_continuation(F.col("line"))
    remains_in_quotes = ends_inside_quotes(F.concat(F.lit('"'), "line"))
    lines = lines.withColumn(
        "stays", F.when(can_continue, remains_in_quotes).otherwise(opens)
    )
    lines = add_running_aggs(lines, flips=sum_before((opens & ~stays).cast("int")))

    is_toggled = F.col("flips") % 2 == 1
    reset_state = F.struct("split", "line_id", (opens != is_toggled).alias("state"))
    lines = add_running_aggs(
        lines, settled=max_before(F.when(opens == stays, reset_state))
    )

    starts_in_quotes = F.coalesce("settled.state", F.lit(False)) != is_toggled
    starts_record = (~F.col("continues")).cast("int")
    lines = lines.withColumn("continues", starts_in_quotes & can_continue).drop(
        "flips", "settled"
    )
    lines = add_running_aggs(lines, record=sum_before(starts_record))
    return materialize(lines.withColumn("record", F.col("record") + starts_record))
