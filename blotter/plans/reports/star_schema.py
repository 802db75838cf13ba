"""A star schema mart: facts plus offense, place and day dimensions with stable surrogate keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean
from blotter.operators.joins import lookup
from blotter.operators.summaries import aggregate_counts
from blotter.schema import LOADED_COLUMNS
from blotter.sinks.file_table import FileStore
from blotter.sinks.tables import Store, Table
from blotter.sources.csv_records import cast_records, filter_well_formed
from blotter.sources.dataset import read_loaded_columns
from blotter.sources.export_lines import read_raw_records
from blotter.workspace import materialize_with_metrics, temporary_scope

FACT_TABLE = "incident_facts"
# Maps each dimension table to its natural key columns.
DIMENSIONS = {
    "offense": ("iucr", "primary_type", "description", "fbi_code"),
    "place": ("block", "district", "location_description"),
    "day": ("day",),
}


@temporary_scope()
def load_mart(incidents: DataFrame, store: Store) -> int:
    """Insert clean incidents whose ids are not yet in the mart and return the number inserted.

    The load is append-only and idempotent. Dimension members are committed before the facts that
    reference them, so a failure leaves at worst unreferenced members and is safe to retry.
    """
    facts = store.table(FACT_TABLE)
    if facts.exists():
        incidents = incidents.join(facts.read(), "incident_id", "left_anti")
    new_incidents, metrics = materialize_with_metrics(
        incidents.select(*LOADED_COLUMNS, F.to_date("occurred_at").alias("day")),
        rows=F.count("*"),
    )
    if metrics["rows"] or not facts.exists():
        new_facts = new_incidents
        for name, columns in DIMENSIONS.items():
            members = _insert_new_members(
                store.table(name), new_incidents.select(*columns), f"{name}_key"
            )
            new_facts = lookup(new_facts, members, columns, "incident_id").drop(
                *columns
            )
        facts.append(new_facts)
    return metrics["rows"]


def read_mart(store: Store) -> DataFrame:
    """Reconstruct the loaded incidents by joining the fact table to its dimensions."""
    incidents = store.table(FACT_TABLE).read()
    for name in DIMENSIONS:
        incidents = lookup(
            incidents, store.table(name).read(), [f"{name}_key"], "incident_id"
        )
    return incidents.select(*LOADED_COLUMNS)


def compute_member_totals(store: Store) -> DataFrame:
    """Return incident and arrest counts per ``dimension`` and ``member_key``, with attributes."""
    facts = store.table(FACT_TABLE).read()
    per_dimension = (
        aggregate_counts(facts, f"{name}_key")
        .join(store.table(name).read(), f"{name}_key")
        .withColumnRenamed(f"{name}_key", "member_key")
        .withColumn("dimension", F.lit(name))
        for name in DIMENSIONS
    )
    members = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), per_dimension
    )
    attributes = (column for columns in DIMENSIONS.values() for column in columns)
    return members.select(
        "dimension", *attributes, "member_key", "incidents", "arrests"
    )


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored incidents, then the newer export, and return member totals after each."""
    store = FileStore.fresh(spark, "mart")
    export = filter_well_formed(cast_records(read_raw_records(spark, data_dir)))
    totals = []
    for load_no, incidents in enumerate(
        (read_loaded_columns(spark, data_dir), export), start=1
    ):
        load_mart(clean(incidents), store)
        totals.append(
            compute_member_totals(store).select(F.lit(load_no).alias("load_no"), "*")
        )
    return totals[0].union(totals[1])


def _insert_new_members(
    dimension: Table, candidates: DataFrame, key_column: str
) -> DataFrame:
    """Insert new members with surrogate keys above the current maximum and return all members."""
    new_members, first_key = candidates.distinct(), 1
    if dimension.exists():
        new_members = new_members.join(
            dimension.read(), candidates.columns, "left_anti"
        )
        first_key += dimension.read().agg(F.max(key_column)).first()[0] or 0
    dimension.append(
        new_members.withColumn(key_column, F.monotonically_increasing_id() + first_key)
    )
    return dimension.read()
