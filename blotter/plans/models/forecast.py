"""Forecasts each district's monthly counts a year ahead."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.cleaning import select_clean_incidents
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize

# Half-lives of the recency weights for the district level and the citywide trend and seasonality.
HALF_LIFE_MONTHS = 30
PATTERN_HALF_LIFE_YEARS = 4
_SEASON_PRIOR = 30


def forecast_year(
    incidents: DataFrame, year: int, outlier_factor: float = 1.5
) -> DataFrame:
    """Return each district's ``forecast`` and ``actual`` count for each month of ``year``.

    Individual districts are too noisy, so trend and seasonality are estimated citywide. Each
    district scales that pattern by its own recency-weighted level. Training uses all earlier
    years, with monthly counts capped at ``outlier_factor`` times the district's 90th percentile.
    Pass infinity to disable the cap.
    """
    offset, count = F.col("offset"), F.col("count")
    month_offset = (F.year("occurred_at") - year) * 12 + F.month("occurred_at") - 1
    past_count = F.when(offset < 0, count)
    cap = outlier_factor * F.percentile(past_count, 0.9).over(
        Window.partitionBy("district")
    )
    monthly_counts = materialize(
        incidents.groupBy("district", month_offset.alias("offset"))
        .count()
        .withColumn("evidence", F.when(past_count > cap, cap).otherwise(past_count))
    )
    # Collects at most one row per month of history to the driver.
    city_counts = dict(
        monthly_counts.dropna().groupBy("offset").sum("evidence").collect()
    )

    weighted_count = F.zeroifnull(
        F.col("evidence") * F.pow(2, offset / HALF_LIFE_MONTHS)
    )
    actuals = (
        F.sum(F.when(offset == month, count).otherwise(0)) for month in range(12)
    )
    factor = F.get(F.lit(_compute_monthly_factors(city_counts)), "index")
    return (
        monthly_counts.groupBy("district")
        .agg(
            F.min(offset).alias("first_offset"),
            F.sum(weighted_count).alias("level"),
            F.array(*actuals).alias("actuals"),
        )
        .where("first_offset < 0")
        .select("district", "level", F.posexplode("actuals").alias("index", "actual"))
        .withColumns({"month": F.col("index") + 1, "forecast": F.col("level") * factor})
        .select("district", "month", "actual", "forecast")
    )


def district_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual counts of clean incidents per district and month of 2025."""
    incidents = read_incidents(spark, data_dir)
    return forecast_year(
        select_clean_incidents(incidents, "district", "occurred_at"), 2025
    )


def _compute_monthly_factors(city_counts: Mapping[int, float]) -> list[float]:
    """Return the multipliers that convert a recency-weighted count into monthly forecasts.

    ``city_counts`` maps past months, as negative offsets, to the citywide count.
    """
    offsets = np.arange(min(city_counts, default=-1), 0)
    counts = np.array([city_counts.get(month, 0) for month in offsets])

    yearly_counts = counts[len(counts) % 12 :].reshape(-1, 12).sum(axis=1)
    growth_rate = 0.0
    if len(yearly_counts) >= 3:
        years = np.arange(-len(yearly_counts), 0)
        weights = (1 + yearly_counts) * 2 ** (years / PATTERN_HALF_LIFE_YEARS)
        growth_rate = (
            np.polyfit(years, np.log1p(yearly_counts), 1, w=np.sqrt(weights))[0] / 12
        )
    # Clamp negative growth so that weights decay faster than the back-projected trend grows.
    growth_rate = max(growth_rate, -0.9 * np.log(2) / (12 * PATTERN_HALF_LIFE_YEARS))

    def decayed_trend(half_life_months: float) -> np.ndarray:
        return np.exp((growth_rate + np.log(2) / half_life_months) * offsets)

    actual = np.bincount(
        offsets % 12, counts * 2 ** (offsets / (12 * PATTERN_HALF_LIFE_YEARS)), 12
    )
    expected = np.bincount(
        offsets % 12, decayed_trend(12 * PATTERN_HALF_LIFE_YEARS), 12
    )
    seasonal = (actual + _SEASON_PRIOR) / (
        expected * actual.sum() / expected.sum() + _SEASON_PRIOR
    )
    exposure = (decayed_trend(HALF_LIFE_MONTHS) * seasonal[offsets % 12]).sum()
    return (np.exp(growth_rate * np.arange(12)) * seasonal / exposure).tolist()
