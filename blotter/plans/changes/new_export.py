"""Jobs that diff a newer export against the stored incidents or reload the years it covers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import (
    any_of,
    first_matching_label,
    concat_matching_labels,
    missing_flags,
)
from blotter.operators.cleaning import clean
from blotter.operators.joins import lookup
from blotter.operators.summaries import aggregate_counts
from blotter.preset import TARGET_TABLE
from blotter.schema import LOADED_COLUMNS
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sources.csv_files import open_csv
from blotter.sources.csv_records import cast_records, filter_well_formed
from blotter.sources.dataset import read_loaded_columns
from blotter.sources.export_lines import read_raw_records, restore_export
from blotter.workspace import materialize


def compare_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the incidents that a new export has ``added``, ``changed`` or ``removed``.

    An old incident counts as removed only if the new export covers its year. Null and NaN compare
    equal. The two sides are unioned and aggregated rather than joined, so hot keys are partially
    aggregated before the shuffle.
    """
    new = materialize(new)
    covered_years = (
        new.select("incident_year").distinct().withColumn("covered", F.lit(True))
    )
    old = lookup(old, covered_years, ["incident_year"], "incident_id").withColumn(
        "is_new", F.lit(False)
    )
    combined = old.unionByName(
        new.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )

    missing = missing_flags(
        combined, [name for name in LOADED_COLUMNS if name != "incident_id"]
    )
    diff_flags = {
        name: _has_multiple_values(F.when(~flag, F.col(name)))
        for name, flag in missing.items()
    }
    compared = combined.groupBy("incident_id").agg(
        F.bool_and("is_new").alias("added"),
        (~F.bool_or("is_new") & F.bool_or("covered")).alias("removed"),
        concat_matching_labels(diff_flags).alias("differing"),
    )
    change_conditions = {
        "added": F.col("added"),
        "removed": F.col("removed"),
        "changed": F.col("differing") != "",
    }
    changed_columns = F.when(F.col("change") == "changed", F.col("differing"))
    return (
        compared.withColumn("change", first_matching_label(change_conditions))
        .where(F.col("change").isNotNull())
        .select("incident_id", "change", changed_columns.alias("changed_columns"))
    )


def reload_years(target: FileTable, df: DataFrame) -> DataFrame:
    """Atomically overwrite the year partitions of ``target`` that are present in ``df``.

    Returns, per year, whether it was ``kept``, ``replaced`` or ``added``, with its row counts.
    Counting reads each file only once, since a kept year has the same files before and after.
    Rows with a null year are never included in ``rows_before``.
    """
    if not target.exists():
        raise FileNotFoundError(f"no table at {target.path}")
    old_folders = set(target.version().folders)
    target.replace_partitions(df)

    folders = set(target.version().folders)
    current = target.read().withColumn("is_current", F.lit(True))
    superseded = target.read(sorted(old_folders - folders)).withColumn(
        "is_current", F.lit(False)
    )
    year = F.col("incident_year")
    is_current = F.col("is_current")
    is_kept = ~any_of(
        year.eqNullSafe(_parse_partition_year(folder))
        for folder in sorted(folders - old_folders)
    )
    rows_before = F.when(is_kept, F.col("rows_after")).otherwise(F.col("rows_replaced"))
    actions = {
        "kept": is_kept,
        "added": F.isnull("rows_before"),
        "replaced": F.lit(True),
    }
    return (
        aggregate_counts(current.union(superseded), year, is_current)
        .groupBy(year)
        .agg(
            F.sum(F.when(~is_current, F.col("incidents"))).alias("rows_replaced"),
            F.sum(F.when(is_current, F.col("incidents"))).alias("rows_after"),
            F.sum(F.when(is_current, F.col("arrests"))).alias("arrests_after"),
        )
        .withColumn("rows_before", F.when(year.isNotNull(), rows_before))
        .select(
            year,
            first_matching_label(actions).alias("action"),
            F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
            "rows_after",
            "arrests_after",
        )
    )


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dataset's export with the stored incidents by content."""
    export = filter_well_formed(cast_records(read_raw_records(spark, data_dir)))
    return compare_exports(read_loaded_columns(spark, data_dir), export)


def reload_extract_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned snapshot partitioned by year, then reload the years in the dataset's export."""
    target = FileStore.fresh(spark, "reload").table(
        TARGET_TABLE, partition_by="incident_year"
    )
    target.create(clean(read_loaded_columns(spark, data_dir)))
    records = open_csv(spark, *restore_export(spark, data_dir)).records
    return reload_years(target, clean(filter_well_formed(cast_records(records))))


def _parse_partition_year(folder: str) -> Column:
    """Parse the year from a partition directory name. Return null for the null-year partition."""
    return F.lit(folder.rpartition("=")[2]).try_cast("int")


def _has_multiple_values(value: Column) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, including null."""
    return (F.min(value) != F.max(value)) | F.count(value).between(1, F.count("*") - 1)
