"""Standalone transform stage, and a lenient variant that drops fewer incidents."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import (
    drop_incomplete,
    keep_first,
    keep_inside,
    standardize_values,
    triage,
)
from blotter.operators.enrichment import (
    with_severity,
    with_target_fields,
    with_time_features,
)
from blotter.operators.spreading import repartition_if_small
from blotter.preset import CRITICAL_COLUMNS
from blotter.schema import TEXT_COLUMNS
from blotter.sources.dataset import read_incidents, read_loaded_columns

log = logging.getLogger(__name__)


def transform_lenient(
    incidents: DataFrame, critical_columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Return one standardized, enriched record per case, filtered to the bounding box.

    Nulls are allowed in non-critical columns. Text is standardized last, because case number
    deduplication and severity lookup depend on the original values.
    """
    return (
        incidents.transform(drop_incomplete, critical_columns)
        .transform(keep_first, ["case_number"], ["incident_id"])
        .transform(keep_inside)
        .transform(with_time_features)
        .transform(with_severity)
        .transform(standardize_values, TEXT_COLUMNS)
    )


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, distinct incidents in the bounding box, with calendar fields and severity.

    Logs the count from each cleaning step.
    """
    clean_df, _, counts = triage(read_loaded_columns(spark, data_dir))
    log.info(
        "cleaning found %d null cells, %d duplicates and %d rows outside the box",
        *counts
    )
    return with_target_fields(clean_df)


def documented_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`transform_lenient` to the incident snapshot."""
    return transform_lenient(read_loaded_columns(spark, data_dir))


def drop_null_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows missing a critical field. Duplicates and nulls in other columns are kept."""
    return drop_incomplete(read_loaded_columns(spark, data_dir), CRITICAL_COLUMNS)


def dedup_by_case_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record with the lowest id per case, with the number of duplicates dropped."""
    incidents = read_loaded_columns(spark, data_dir)
    return keep_first(
        incidents, ["case_number"], ["incident_id"], count_dropped_as="rows_dropped"
    )


def standardize_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row's text columns, trimmed and in title case."""
    text_df = read_incidents(spark, data_dir).select("incident_id", *TEXT_COLUMNS)
    return standardize_values(repartition_if_small(text_df), TEXT_COLUMNS)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's time features and published year, which can differ from the derived one."""
    incidents = read_incidents(spark, data_dir)
    return with_time_features(
        incidents.select("incident_id", "occurred_at", "incident_year")
    )
