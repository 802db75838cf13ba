"""A self-exciting point process on a grid of cells and days (after Mohler et al., JASA 2011).

A cell's expected daily count is a background rate plus a rate triggered by recent incidents in the
cell and its neighbors. The background distributes the recent citywide level partly uniformly and
partly by each cell's long-run share. Component weights are fitted by expectation-maximization (EM).
"""

import logging
from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.functions.geometry import NEIGHBOR_OFFSETS, grid_cell, explode_to_cells
from blotter.operators.cleaning import select_clean_incidents
from blotter.operators.joins import lookup
from blotter.sources.dataset import read_incidents
from blotter.workspace import cached, materialize

FORECAST_DAYS = 7
LEVEL_DAYS = 28
BACKGROUNDS = ("even", "usual")

_CELL_COLUMNS = ("cell_x", "cell_y")
_EPOCH = date(1970, 1, 1)

log = logging.getLogger(__name__)


class Trigger(NamedTuple):
    """A triggering component: incidents in a cell or its eight neighbors over a range of lags."""

    around: bool
    first_delay: int
    last_delay: int

    @property
    def name(self) -> str:
        """The name of this trigger's exposure column."""
        return f"{'around' if self.around else 'here'}_{self.first_delay}_{self.last_delay}"

    @property
    def delays(self) -> range:
        """The lags in days."""
        return range(self.first_delay, self.last_delay + 1)

    def exposure(self) -> Column:
        """Return the triggering incident count, normalized by the cells and days it affects."""
        cell_window = Window.partitionBy(*_CELL_COLUMNS).orderBy("day")
        lag_window = cell_window.rangeBetween(-self.last_delay, -self.first_delay)
        num_cells = len(NEIGHBOR_OFFSETS) - 1 if self.around else 1
        count = F.coalesce(
            F.sum("around" if self.around else "here").over(lag_window), F.lit(0)
        )
        return count / (num_cells * len(self.delays))

    def unseen_fraction(self, days_ahead: Column) -> Column:
        """Return the fraction of lags that fall on unobserved days in the forecast period."""
        unobserved_lags = F.least(
            days_ahead - self.first_delay + 1, F.lit(len(self.delays))
        )
        return F.greatest(unobserved_lags, F.lit(0)) / len(self.delays)


TRIGGERS = tuple(
    Trigger(around, *delays)
    for around in (False, True)
    for delays in ((1, 2), (3, 7), (8, 14))
)


def forecast_weekly_risk(
    incidents: DataFrame, as_of: date | None = None, max_steps: int = 100
) -> DataFrame:
    """Fit on data through ``as_of`` and forecast next week's ``expected_incidents`` per cell.

    The forecast is split into ``background`` and incidents ``triggered`` by observed ones.
    ``branching_ratio`` is the expected number of incidents that one incident triggers directly, and
    ``converged`` indicates whether the fit converged within ``max_steps``. ``as_of`` defaults to
    the last day with sufficient reporting coverage, which is robust to outlier dates.
    """
    daily_df = materialize(
        incidents.groupBy(*_CELL_COLUMNS, F.unix_date("day").alias("day")).count()
    )
    start_day = (
        (as_of - _EPOCH).days if as_of else _find_last_well_covered_day(daily_df)
    ) + 1
    if (
        num_excluded := daily_df.where(F.col("day") >= start_day)
        .agg(F.sum("count"))
        .first()[0]
    ):
        log.warning(
            "%d incidents are dated in or after the mapped week and are not used",
            num_excluded,
        )
    exposures = materialize(
        _compute_exposures(daily_df.where(F.col("day") < start_day), start_day)
    )
    weights, converged = fit_weights(exposures.where("here > 0"), max_steps)

    def weighted_sum(names: Iterable[str]) -> Column:
        return sum(weights[name] * F.col(name) for name in names)

    # Incidents in the forecast week also trigger others. Assume they follow the background rate.
    horizon = F.col("day") - start_day
    branching = sum(weights[t.name] for t in TRIGGERS)
    unobserved_weight = sum(
        weights[t.name] * t.unseen_fraction(horizon) for t in TRIGGERS
    )
    background = F.sum(
        weighted_sum(BACKGROUNDS) * (1 + unobserved_weight / (1 - branching))
    )
    triggered = F.sum(weighted_sum(t.name for t in TRIGGERS))
    return (
        exposures.where(horizon >= 0)
        .groupBy(*_CELL_COLUMNS)
        .agg(
            F.lit(_EPOCH + timedelta(days=start_day)).alias("week_start"),
            background.alias("background"),
            triggered.alias("triggered"),
            (background + triggered).alias("expected_incidents"),
            F.lit(branching).alias("branching_ratio"),
            F.lit(converged).alias("converged"),
        )
    )


def fit_weights(
    observed: DataFrame, max_steps: int, tolerance: float = 2e-3
) -> tuple[dict[str, float], bool]:
    """Fit each component's share of all incidents by EM and return ``(weights, converged)``.

    Each iteration attributes every incident to components in proportion to their predicted rates.
    """
    weights = dict.fromkeys(BACKGROUNDS, 0.44) | {
        trigger.name: 0.02 for trigger in TRIGGERS
    }
    with cached(observed.select("here", *weights)) as df:
        for _ in range(max_steps):
            rates = [f"{weight:e} * {name}" for name, weight in weights.items()]
            shares = (
                f"sum(here * {rate} / ({' + '.join(rates)})) / sum(here)"
                for rate in rates
            )
            prev_weights = weights
            weights = {
                name: w or 0.0
                for name, w in zip(weights, df.selectExpr(*shares).first())
            }
            if (
                sum(abs(weights[name] - prev_weights[name]) for name in weights)
                < tolerance
            ):
                return weights, True
    log.warning("the risk model had not converged after %d steps", max_steps)
    return weights, False


def self_exciting_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's incidents per 1,000-foot grid cell for patrol planning."""
    day = F.col("occurred_at").cast("date").alias("day")
    return forecast_weekly_risk(
        select_clean_incidents(read_incidents(spark, data_dir), day, *grid_cell(1000))
    )


def _find_last_well_covered_day(daily_df: DataFrame) -> int:
    """Return the last day whose trailing four weeks have at least 25% of the median active days."""
    # These unpartitioned windows process only one row per calendar day.
    trailing_window = Window.orderBy("day").rangeBetween(1 - LEVEL_DAYS, 0)
    days = (
        daily_df.select("day")
        .distinct()
        .withColumn("active", F.count("*").over(trailing_window))
    )
    days = days.withColumn("usual", F.median("active").over(Window.partitionBy()))
    covered_days = days.where("active >= least(usual, greatest(2, usual / 4))")
    return covered_days.agg(F.max("day")).first()[0] or 0


def _compute_exposures(daily_df: DataFrame, start_day: int) -> DataFrame:
    """Compute each component's unweighted rate per cell for incident days and forecast days."""
    count = F.col("count")
    is_neighbor = F.col("moved")
    day = F.col("day")
    active_cells = daily_df.select(*_CELL_COLUMNS).distinct()
    num_cells = (
        explode_to_cells(active_cells, NEIGHBOR_OFFSETS)
        .select(*_CELL_COLUMNS)
        .distinct()
        .count()
    )
    forecast_day = F.explode(
        F.sequence(F.lit(start_day), F.lit(start_day + FORECAST_DAYS - 1))
    )
    cell_days = daily_df.union(active_cells.select("*", forecast_day, F.lit(0)))

    cell_exposures = (
        explode_to_cells(cell_days, NEIGHBOR_OFFSETS)
        .repartition(*_CELL_COLUMNS)
        .groupBy(*_CELL_COLUMNS, day)
        .agg(
            F.sum(F.when(is_neighbor, 0).otherwise(count)).alias("here"),
            F.sum(F.when(is_neighbor, count).otherwise(0)).alias("around"),
        )
        .withColumns({trigger.name: trigger.exposure() for trigger in TRIGGERS})
        .withColumn(
            "cell_count",
            _sum_excluding_nearby_days("here", Window.partitionBy(*_CELL_COLUMNS)),
        )
        .where((F.col("here") > 0) | (day >= start_day))
    )

    # These unpartitioned windows process only one row per calendar day.
    trailing_window = Window.orderBy(day).rangeBetween(-LEVEL_DAYS, -1)
    window_start = F.greatest(day - LEVEL_DAYS, F.min(day).over(Window.orderBy(day)))
    level = F.sum(count).over(trailing_window) / (
        F.least(day, F.lit(start_day)) - window_start
    )
    city_counts = cell_days.groupBy(day).agg(F.sum(count).alias("count"))
    city_stats = city_counts.select(
        day,
        F.coalesce(level, F.lit(1 / LEVEL_DAYS)).alias("level"),
        _sum_excluding_nearby_days("count", Window.partitionBy()).alias("city_count"),
    )
    share = F.col("cell_count") / F.greatest("city_count", F.lit(1))
    return lookup(cell_exposures, city_stats, ["day"], "cell_x").withColumns(
        {"even": F.col("level") / max(num_cells, 1), "usual": F.col("level") * share}
    )


def _sum_excluding_nearby_days(column: str, partition_spec: WindowSpec) -> Column:
    """Sum over all days except nearby ones, so that clusters do not inflate the background rate."""
    window = partition_spec.orderBy("day")
    max_lag = max(trigger.last_delay for trigger in TRIGGERS)
    all_days = window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.sum(column).over(all_days) - F.sum(column).over(
        window.rangeBetween(-max_lag, max_lag)
    )
