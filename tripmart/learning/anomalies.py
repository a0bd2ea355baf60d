"""Trip anomaly detection using robust z-scores within peer groups.

Each signal compares one trip measure with that of similar trips: the deviation from the peer median,
divided by the interquartile range scaled to a normal distribution. Medians and quartiles are used
because they are robust to the outliers being detected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    rint,
    sqrt,
    struct,
    zeroifnull,
)

from tripmart.learning.features import log_bucket, categorical_feature
from tripmart.operators.joins import look_up
from tripmart.operators.quantiles import percentile, with_positions
from tripmart.sources.schemas import ROUTE
from tripmart.sources.scratch import materialize

SCORED_COLUMNS = (
    "trip_id",
    "pickup_date",
    *ROUTE,
    "rate_code_name",
    "trip_distance",
    "trip_duration_minutes",
    "avg_speed_mph",
    "fare_amount",
    "tip_pct",
)

# Bin width for the log-scale measures. Binning keeps the cardinality per peer group low.
_RESOLUTION = 0.02
_IQR_OF_NORMAL = 1.349
_GLOBAL_PEER_GROUP = "*"


@dataclass(frozen=True)
class _Signal:
    """A measure and its peer group key. `min_spread` avoids inflated z-scores in uniform groups, e.g. flat fares."""

    measure: Column
    peers: Column
    min_spread: float


def _build_signals() -> dict[str, _Signal]:
    return {
        "distance": _Signal(log("trip_distance"), categorical_feature(*ROUTE), 0.25),
        "speed": _Signal(
            log("avg_speed_mph"),
            categorical_feature(log_bucket("trip_duration_minutes")),
            0.2,
        ),
        "fare": _Signal(
            asinh("fare_amount"),
            categorical_feature("rate_code_name", log_bucket("trip_distance", 3)),
            0.15,
        ),
        "tip": _Signal(
            asinh(col("tip_pct") / 50),
            categorical_feature(log_bucket("fare_amount")),
            0.1,
        ),
    }


def compute_anomaly_scores(
    fact: DataFrame, prior_weight: float = 2.0, threshold: float = 6.0
) -> DataFrame:
    """Score every trip. `anomaly_score` is the L2 norm of its z-scores; `main_signal` names the most extreme.

    Z-scores are signed, and null where the measure is missing. Peer statistics are weighted by peer count
    and shrunk towards the global statistics, which have a pseudo-count of `prior_weight`.
    """
    signals = _build_signals()
    stats = materialize(_compute_peer_stats(fact, signals), "norms")
    scored = fact
    for name, signal in signals.items():
        signal_stats = stats.filter(col("signal") == name)
        global_stats = (
            signal_stats.filter(col("peers") == _GLOBAL_PEER_GROUP)
            .select("norm")
            .scalar()
        )
        scored = look_up(
            scored.withColumn("_peers", signal.peers),
            "_peers",
            signal_stats,
            "peers",
            {"norm": "_norm"},
        )
        peer_stats, peer_count = col("_norm"), col("_norm.trips") - 1
        peer_weight = peer_count / (peer_count + prior_weight)
        median, spread = (
            peer_weight * peer_stats[stat] + (1 - peer_weight) * global_stats[stat]
            for stat in ("median", "spread")
        )
        z_score = (signal.measure - median) / greatest(spread, lit(signal.min_spread))
        scored = scored.withColumn(f"{name}_deviation", z_score).drop("_peers", "_norm")
    z_scores = {name: zeroifnull(f"{name}_deviation") for name in signals}
    score = sqrt(sum(z_score * z_score for z_score in z_scores.values()))
    largest = greatest(
        *[
            struct(F.abs(value), lit(name).alias("signal"))
            for name, value in z_scores.items()
        ]
    )
    return scored.select(
        "trip_id",
        "pickup_date",
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
        largest["signal"].alias("main_signal"),
        *[f"{name}_deviation" for name in signals],
    )


def _compute_peer_stats(fact: DataFrame, signals: dict[str, _Signal]) -> DataFrame:
    """Compute each signal's median and spread, per peer group and globally, in one pass over the trips."""
    binned_measures = [
        struct(lit(name), signal.peers, rint(signal.measure / _RESOLUTION))
        for name, signal in signals.items()
    ]
    group_keys = ["signal", "peers"]
    histogram = (
        fact.select(inline(array(*binned_measures)).alias(*group_keys, "step"))
        .filter(isnotnull("step"))
        .groupBy(*group_keys, "step")
        .count()
        .withColumn("peers", explode(array("peers", lit(_GLOBAL_PEER_GROUP))))
        .groupBy(*group_keys, "step")
        .agg(F.sum("count").alias("frequency"))
    )
    q1, median, q3 = (
        percentile("step", percent) * _RESOLUTION for percent in (25, 50, 75)
    )
    spread = (q3 - q1) / _IQR_OF_NORMAL
    stats = struct(
        median.alias("median"),
        spread.alias("spread"),
        F.sum("frequency").alias("trips"),
    )
    return (
        with_positions(histogram, group_keys, "step")
        .groupBy(*group_keys)
        .agg(stats.alias("norm"))
    )
