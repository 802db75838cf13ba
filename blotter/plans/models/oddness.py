"""Ranks records by how anomalous their value combinations are, to detect data entry errors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geometry import grid_cell
from blotter.functions.wallclock import day_period
from blotter.operators.joins import lookup
from blotter.operators.quantiles import rank_values
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize

# Weight, in records, of the marginal distribution used to smooth each context's counts.
PSEUDOCOUNT = 0.5


def get_context_value_pairs() -> dict[str, tuple[Column, Column]]:
    """Return named (context, value) column pairs, where each value is scored given its context."""
    has_point = F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull()
    area = F.when(has_point, F.struct(*grid_cell(10_000)))
    lat_lon = (F.col("latitude"), F.col("longitude"))
    has_lat_lon = F.nanvl(lat_lon[0] + lat_lon[1], F.lit(None)).isNotNull()
    lat_lon_bin = F.when(
        has_lat_lon, F.array(*(F.rint(coord * 10) for coord in lat_lon))
    )
    offense = F.col("primary_type")
    code = F.col("iucr")
    occurred_at = F.col("occurred_at")
    return {
        "rare_type": (F.lit(0), offense),
        "rare_code": (F.lit(0), code),
        "rare_block": (F.lit(0), F.col("block")),
        "rare_year": (F.lit(0), F.year(occurred_at)),
        "type_for_code": (code, offense),
        "code_for_offense": (F.struct(offense, "description"), code),
        "class_for_code": (code, F.col("fbi_code")),
        "place_for_type": (offense, F.col("location_description")),
        "time_for_type": (offense, day_period(occurred_at)),
        "date_for_year": (F.col("incident_year"), F.year(occurred_at)),
        "area_for_block": (F.col("block"), area),
        "district_for_area": (area, F.col("district")),
        "degrees_for_area": (area, lat_lon_bin),
    }


def score_anomalies(
    incidents: DataFrame, pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return each incident's anomaly score (``oddness``), descending ``rank`` and ``main_reason``.

    Each value is scored by its excess surprisal: its information content in bits minus the mean
    for its context. A rare value therefore scores high in a context dominated by one value and low
    in a context with many. Counts are leave-one-out, so a value or context that occurs only once
    is treated as unseen. The anomaly score is the sum of the positive excess surprisals. Missing
    values contribute nothing, and ``main_reason`` is null when the score is zero.
    """
    pair_hashes = {
        name: F.when(
            context.isNotNull() & value.isNotNull(),
            F.struct(
                F.xxhash64(context).alias("context"), F.xxhash64(value).alias("value")
            ),
        )
        for name, (context, value) in pairs.items()
    }
    hashed_df = materialize(
        incidents.withColumns(pair_hashes).select("incident_id", *pairs).distinct()
    )
    long_df = hashed_df.unpivot("incident_id", list(pairs), "reason", "fact").select(
        "*", "fact.*"
    )

    keys = ["reason", "context", "value"]
    surprisal = F.col("surprise")
    reasons = F.lit(list(pairs))
    scores = materialize(
        lookup(
            long_df,
            _compute_surprisal(long_df.dropna().groupBy(*keys).count()),
            keys,
            "incident_id",
        )
        .groupBy("incident_id")
        .agg(
            F.round(F.coalesce(F.sum(surprisal), F.lit(0.0)), 3).alias("oddness"),
            F.max_by(F.array_position(reasons, F.col("reason")), surprisal).alias(
                "top"
            ),
        )
    )
    rank = F.col("group_size") - F.col("smaller") - F.col("copies") + 1
    ranks = rank_values(scores, [], "oddness").select(
        F.col("value").alias("oddness"), rank.alias("rank")
    )
    main_reason = F.when(
        F.col("oddness") > 0, F.element_at(reasons, F.col("top").cast("int"))
    )
    return lookup(scores, ranks, ["oddness"], "incident_id").select(
        "incident_id", "oddness", "rank", main_reason.alias("main_reason")
    )


def unusual_incident_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dataset's incidents by anomaly score across offense, place, time and position."""
    return score_anomalies(read_incidents(spark, data_dir), get_context_value_pairs())


def _compute_surprisal(counts: DataFrame) -> DataFrame:
    counts, count, context_keys = (
        materialize(counts),
        F.col("count"),
        ["reason", "context"],
    )

    def with_total(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.join(counts.groupBy(*keys).agg(F.sum(count).alias(name)), keys)

    prior = (F.col("of_value") - 1 + PSEUDOCOUNT) / F.col("of_reason")
    probability = (count - 1 + PSEUDOCOUNT * prior) / (
        F.col("of_context") - 1 + PSEUDOCOUNT
    )
    scored = materialize(
        counts.transform(with_total, ["reason"], "of_reason")
        .transform(with_total, ["reason", "value"], "of_value")
        .transform(with_total, context_keys, "of_context")
        .withColumn("bits", -F.log2(probability))
    )
    mean_surprisal = (F.sum(count * F.col("bits")) / F.sum(count)).alias("usual")
    anomalies = (
        scored.join(scored.groupBy(*context_keys).agg(mean_surprisal), context_keys)
        .withColumn("surprise", F.round(F.col("bits") - F.col("usual"), 2))
        .where("surprise > 0")
    )

    # Cap scores at their tail surprisal so common events, like a block's first incident, score low.
    tail_window = Window.partitionBy("reason").orderBy(F.desc("surprise"))
    tail_counts = anomalies.groupBy("reason", "surprise").agg(
        F.sum(F.sum(count)).over(tail_window).alias("as_surprising")
    )
    tail_surprisal = F.log2(F.col("of_reason") / F.col("as_surprising"))
    return anomalies.join(tail_counts, ["reason", "surprise"]).select(
        *context_keys, "value", F.least("surprise", tail_surprisal).alias("surprise")
    )
