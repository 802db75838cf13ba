"""Recovers incidents rejected by cleaning by imputing their missing values."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import concat_matching_labels
from blotter.operators.cleaning import clean, is_clean
from blotter.operators.joins import LookupTable
from blotter.plans.repair.positions import POSITION_COLUMNS, impute_positions
from blotter.plans.spatial.beats import assign_beats
from blotter.preset import TARGET_TABLE
from blotter.schema import LOADED_COLUMNS
from blotter.sinks.file_table import FileStore
from blotter.sinks.tables import Table
from blotter.sources.dataset import read_loaded_columns, read_table
from blotter.workspace import materialize, materialize_with_metrics

CODE_LOOKUP_COLUMNS = ("primary_type", "description", "fbi_code")

log = logging.getLogger(__name__)


class RepairLoadResult(NamedTuple):
    """Counts of repaired incidents appended to the target and incidents that remain rejected."""

    rescued: int
    still_dropped: int


def repair_rejected_incidents(
    incidents: DataFrame, beats: DataFrame, codes: DataFrame
) -> DataFrame:
    """Deduplicate rejected incidents, impute missing values and list the ``repaired_columns``.

    Incomplete positions are replaced with the block median. Missing districts are then looked up by
    coordinates, and missing offense fields by offense code. Other invalid values are not corrected.
    """
    rejected_df = incidents.where(~is_clean(incidents)).distinct()
    positions = impute_positions(incidents).select(
        "incident_id", F.struct(*POSITION_COLUMNS).alias("new")
    )
    position = F.coalesce("new", F.struct(*POSITION_COLUMNS))
    imputed_df = materialize(
        rejected_df.withColumn("original", F.struct(*LOADED_COLUMNS))
        .join(positions, "incident_id", "left")
        .withColumns({name: position[name] for name in POSITION_COLUMNS})
    )

    districts = assign_beats(imputed_df.where(F.isnull("district")), beats)
    code_lookup = codes.select("iucr", F.struct(*CODE_LOOKUP_COLUMNS).alias("listed"))
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col("original")[name])
        for name in LOADED_COLUMNS
    }
    return (
        LookupTable(code_lookup, stored=True)
        .join(imputed_df, ["iucr"], "incident_id")
        .join(districts, "incident_id", "left")
        .withColumn("district", F.coalesce("district", "located_district"))
        .withColumns(
            {name: F.coalesce(name, f"listed.{name}") for name in CODE_LOOKUP_COLUMNS}
        )
        .select(
            *LOADED_COLUMNS,
            concat_matching_labels(change_flags).alias("repaired_columns"),
        )
    )


def load_repaired_incidents(repaired: DataFrame, target: Table) -> RepairLoadResult:
    """Append repaired incidents that are now clean and not yet in the target, in a single write."""
    repaired, reject_metrics = materialize_with_metrics(
        repaired, dropped=F.count_if(~is_clean(repaired))
    )
    clean_df = repaired.where(is_clean(repaired))
    existing_df = target.read().join(clean_df, "incident_id", "left_semi")
    new_df, append_metrics = materialize_with_metrics(
        clean_df.join(existing_df, "incident_id", "left_anti"), rows=F.count("*")
    )
    if append_metrics["rows"]:
        target.append(new_df)
    return RepairLoadResult(append_metrics["rows"], reject_metrics["dropped"])


def rescue_dropped_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean incidents, then append and return the successfully repaired ones."""
    incidents = read_loaded_columns(spark, data_dir)
    target = FileStore.fresh(spark, "rescue").table(TARGET_TABLE)
    target.create(
        clean(incidents).withColumn("repaired_columns", F.lit(None).cast("string"))
    )

    beats, codes = (
        read_table(spark, data_dir, name) for name in ("beat_areas", "offense_codes")
    )
    result = load_repaired_incidents(
        repair_rejected_incidents(incidents, beats, codes), target
    )
    log.info("rescued %d incidents; %d stay dropped", *result)
    return target.read().where(F.isnotnull("repaired_columns"))
