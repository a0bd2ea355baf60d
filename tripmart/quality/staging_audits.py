"""Staging layer audits: rejected records, reconciliation, reversed charges and the impact of rule changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
    year,
)

from tripmart.functions.columns import null_as_false
from tripmart.functions.exact import exact_sum, to_hundredths, cents_to_money_total
from tripmart.functions.times import day_of, month_number
from tripmart.models.enriched import enrich_trips
from tripmart.models.staging import (
    CURRENT_RULES,
    DEDUP_ORDER,
    TripValidationRules,
    conform_trips,
    stage_trips,
)
from tripmart.operators.dedup import drop_first
from tripmart.operators.joins import diff_by_key, join_null_safe
from tripmart.operators.ranking import cumulative_share
from tripmart.sources.schemas import (
    FILE_MONTH,
    RAW_TRIP_COLUMNS,
    TEXT,
    TRIP_KEY,
    TRIP_KEY_BY_TIME,
)
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import TableSpec

REJECTED_TRIPS = TableSpec("quarantine/trips", RAW_TRIP_COLUMNS | {"reason": TEXT})


def find_rejected_trips(raw_trips: DataFrame) -> DataFrame:
    """Return every raw record that staging drops. `reason` is the first failed validation rule, or 'duplicate'."""
    records = raw_trips.selectExpr(*RAW_TRIP_COLUMNS)
    invalid = records.filter(CURRENT_RULES.rejects()).withColumn(
        "reason", CURRENT_RULES.first_failure()
    )
    duplicates = drop_first(
        records.filter(CURRENT_RULES.accepts()), TRIP_KEY_BY_TIME, DEDUP_ORDER
    )
    return invalid.unionByName(duplicates.withColumn("reason", lit("duplicate")))


def reconcile_files(raw_trips: DataFrame) -> DataFrame:
    """Break down each monthly file's row count and total amount into invalid, duplicate and kept."""
    cents = to_hundredths("total_amount")
    is_invalid = CURRENT_RULES.rejects()
    raw_totals = raw_trips.groupBy(*FILE_MONTH).agg(
        count("*").alias("raw_rows"),
        F.sum(cents).alias("raw_cents"),
        count_if(is_invalid).alias("invalid_rows"),
        F.sum(when(is_invalid, cents)).alias("invalid_cents"),
    )
    staged_totals = stage_trips(raw_trips).groupBy(*FILE_MONTH)
    staged_totals = staged_totals.agg(
        count("*").alias("kept_rows"), F.sum(cents).alias("kept_cents")
    )
    duplicate_totals = {
        f"duplicate_{unit}": col(f"raw_{unit}")
        - col(f"invalid_{unit}")
        - col(f"kept_{unit}")
        for unit in ("rows", "cents")
    }
    categories = ("raw", "invalid", "duplicate", "kept")
    return (
        raw_totals.join(staged_totals, list(FILE_MONTH), "left")
        .fillna(0)
        .withColumns(duplicate_totals)
        .select(
            *FILE_MONTH,
            *[f"{category}_rows" for category in categories],
            *[
                cents_to_money_total(f"{category}_cents").alias(f"{category}_amount")
                for category in categories
            ],
        )
    )


def score_vendors(raw_trips: DataFrame) -> DataFrame:
    """Count invalid, duplicate, kept and misfiled (kept, but in the wrong month) records per vendor and file month.

    A record is counted under every validation rule that it fails, so each rule can be monitored independently.
    """
    group_keys = ["vendor_id", *FILE_MONTH]
    raw_counts = raw_trips.groupBy(*group_keys).agg(
        count("*").alias("records"),
        count_if(CURRENT_RULES.rejects()).alias("invalid_rows"),
        *[
            count_if(~null_as_false(rule)).alias(f"bad_{name}_rows")
            for name, rule in CURRENT_RULES.tests().items()
        ],
    )
    staged = stage_trips(raw_trips).groupBy(*group_keys)
    staged = staged.agg(
        count("*").alias("kept_rows"),
        count_if(_months_late() != 0).alias("misfiled_rows"),
    )
    return (
        join_null_safe(raw_counts, staged, group_keys, "left")
        .fillna(0)
        .withColumn(
            "duplicate_rows", col("records") - col("invalid_rows") - col("kept_rows")
        )
        .withColumn("kept_share", col("kept_rows") / col("records"))
    )


def _months_late() -> Column:
    return month_number(*FILE_MONTH) - month_number(
        year("pickup_datetime"), F.month("pickup_datetime")
    )


def compute_filing_delays(staged_trips: DataFrame) -> DataFrame:
    """Aggregate trips by pickup month and filing delay in months, with each month's cumulative completeness."""
    month = trunc(day_of("pickup_datetime"), "month")
    return (
        staged_trips.groupBy(
            month.alias("pickup_month"), _months_late().alias("months_late")
        )
        .agg(count("*").alias("trips"), exact_sum("total_amount").alias("revenue"))
        .withColumn(
            "complete_share", cumulative_share("trips", ["pickup_month"], "months_late")
        )
    )


def match_reversals(raw_trips: DataFrame) -> DataFrame:
    """Match reversals to charges by trip key and amount, and flag charges that still count as revenue.

    Reversals and charges are counted rather than paired, and aggregated before any join, so a heavily duplicated
    record joins as a single row. When the reversed keys are small enough to broadcast, Spark filters by them first.
    """
    total = col("total_amount")
    reversed_keys = materialize(
        raw_trips.filter(total < 0).select(*TRIP_KEY).distinct(), "reversed-keys"
    )
    amounts = raw_trips.groupBy(*TRIP_KEY_BY_TIME, F.abs(total).alias("amount")).agg(
        count_if(total < 0).alias("reversal_rows"),
        count_if(total > 0).alias("charge_rows"),
        F.min(when(CURRENT_RULES.accepts(), struct(*DEDUP_ORDER))).alias("best_record"),
    )
    amounts = materialize(
        join_null_safe(amounts, reversed_keys, TRIP_KEY_BY_TIME, "left_semi"),
        "reversed-trips",
    )
    staged = amounts.groupBy(*TRIP_KEY_BY_TIME).agg(
        F.min("best_record")["total_amount"].alias("staged_total")
    )
    return join_null_safe(
        amounts.filter("reversal_rows > 0"), staged, TRIP_KEY_BY_TIME
    ).select(
        *TRIP_KEY,
        "amount",
        "reversal_rows",
        "charge_rows",
        greatest(col("reversal_rows") - col("charge_rows"), lit(0)).alias(
            "unmatched_reversals"
        ),
        null_as_false(col("staged_total") == col("amount")).alias("still_counted"),
    )


def compute_net_revenue(raw_trips: DataFrame) -> DataFrame:
    """Compute daily revenue net of reversals. Staging drops a reversal as invalid but keeps the original charge."""
    pickup_date = day_of("pickup_datetime").alias("pickup_date")
    gross_totals = stage_trips(raw_trips).groupBy(pickup_date)
    gross_totals = gross_totals.agg(
        count("*").alias("trips"), F.sum(to_hundredths("total_amount")).alias("gross")
    )
    reversals = match_reversals(raw_trips).filter("still_counted").groupBy(pickup_date)
    reversals = reversals.agg(
        count("*").alias("reversed_trips"),
        F.sum(to_hundredths("amount")).alias("reversed"),
    )
    return (
        gross_totals.join(reversals, "pickup_date", "left")
        .fillna(0)
        .withColumn("net", col("gross") - col("reversed"))
        .select(
            "pickup_date",
            "trips",
            "reversed_trips",
            *[
                cents_to_money_total(measure).alias(f"{measure}_revenue")
                for measure in ("gross", "reversed", "net")
            ],
        )
    )


def compute_rule_change_impact(
    raw_trips: DataFrame, zones: DataFrame, candidate_rules: TripValidationRules
) -> DataFrame:
    """Return the fact rows that the candidate validation rules would add, remove or modify.

    A single aggregation selects each trip's deduplicated record under both rule sets. Only trips whose
    selected records differ are then built twice and compared, which avoids building two full fact tables.
    """
    rule_sets = {"before": CURRENT_RULES, "after": candidate_rules}
    record = struct(*DEDUP_ORDER)
    deduplicated = raw_trips.groupBy(*TRIP_KEY_BY_TIME).agg(
        *[
            F.min(when(rules.accepts(), record)).alias(version)
            for version, rules in rule_sets.items()
        ]
    )
    affected = materialize(
        deduplicated.filter(~col("before").eqNullSafe(col("after"))), "affected-trips"
    )
    before, after = (
        enrich_trips(
            conform_trips(
                affected.filter(isnotnull(version)).select(*TRIP_KEY, f"{version}.*")
            ),
            zones,
        )
        for version in rule_sets
    )
    return diff_by_key(before, after, "trip_id").selectExpr(
        "trip_id",
        "change_type",
        "changed_columns",
        "before.total_amount AS current_total",
        "after.total_amount AS candidate_total",
    )
