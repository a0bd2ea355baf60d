"""Aggregate expressions shared across reports, with their standard aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmart.functions.exact import exact_sum, to_hundredths

PICKUP_MONTH = ("pickup_year", "pickup_month")


def trips() -> Column:
    """Return an aggregate expression for the trip count."""
    return count("*").alias("trips")


def sum_revenue() -> Column:
    """Return an aggregate expression for total revenue in dollars."""
    return exact_sum("total_amount").alias("revenue")


def sum_revenue_cents() -> Column:
    """Return an aggregate expression for total revenue in integer cents, for ranking or further aggregation."""
    return F.sum(to_hundredths("total_amount")).alias("cents")
