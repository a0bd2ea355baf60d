"""Payment type and tipping reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from tripmart.functions.exact import to_hundredths
from tripmart.models.codes import CARD, PAYMENT_TYPES
from tripmart.operators.ranking import cumulative_share, share_of_total
from tripmart.reports.measures import PICKUP_MONTH, trips

# The report column for each payment code.
PAYMENT_COLUMNS = dict(
    zip(
        PAYMENT_TYPES,
        (
            "credit_card",
            "cash",
            "no_charge",
            "dispute",
            "unknown_payment",
            "voided_trip",
        ),
        strict=True,
    )
)


def compute_payment_mix(fact: DataFrame) -> DataFrame:
    """Pivot trip counts by payment type per month and borough, with the share of revenue paid by card."""
    payment_type = col("payment_type_name")
    total_cents = to_hundredths("total_amount")
    card_cents = when(payment_type == PAYMENT_TYPES[CARD], total_cents).otherwise(0)
    return fact.groupBy(*PICKUP_MONTH, "pickup_borough").agg(
        *[
            count_if(payment_type == PAYMENT_TYPES[code]).alias(column)
            for code, column in PAYMENT_COLUMNS.items()
        ],
        count_if(payment_type.isNull()).alias("unlabelled"),
        trips(),
        try_divide(F.sum(card_cents), F.sum(total_cents)).alias("card_revenue_share"),
    )


def compute_tip_histogram(
    fact: DataFrame, bin_width: int = 5, max_tip_pct: int = 50
) -> DataFrame:
    """Count card trips per borough and tip rate bin. Negative rates share one bin, as do rates >= `max_tip_pct`."""
    bin_start = (
        floor(least(greatest("tip_pct", lit(-bin_width)), lit(max_tip_pct)) / bin_width)
        * bin_width
    )
    group_keys = ["pickup_borough"]
    return (
        fact.filter(isnotnull("tip_pct"))
        .groupBy(*group_keys, bin_start.cast("int").alias("band_start"))
        .agg(trips(), count_if(col("tip_amount") == 0).alias("untipped"))
        .withColumn("borough_share", share_of_total("trips", group_keys))
        .withColumn(
            "cumulative_share", cumulative_share("trips", group_keys, "band_start")
        )
    )
