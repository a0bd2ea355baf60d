"""Fixed-point sums and ratios that do not depend on row order.

The models publish amounts and distances as doubles with two decimal places. Floating-point sums
vary slightly with partitioning, which can change a rounded mean. These functions therefore work
in integer hundredths and round once at the end, rounding half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, rint, when

from tripmart.functions.columns import ColumnOrName, as_column

WIDE_INTEGER_TYPE = "decimal(38,0)"
MONEY_TOTAL_TYPE = "decimal(18,2)"


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`, toward negative infinity."""
    return value - pmod(value, lit(step))


def to_hundredths(value: ColumnOrName) -> Column:
    """Convert a value with two decimal places to integer hundredths, such as dollars to cents."""
    return rint(as_column(value) * 100.0).cast("bigint")


def cents_to_dollars(cents: ColumnOrName, digits: int = 2) -> Column:
    """Convert integer cents to dollars, rounded to `digits` decimal places."""
    return F.round(_to_decimal_dollars(cents), digits).cast("double")


def cents_to_money_total(cents: ColumnOrName) -> Column:
    """Convert integer cents to an exact decimal dollar amount."""
    return _to_decimal_dollars(cents).cast(MONEY_TOTAL_TYPE)


def _to_decimal_dollars(cents: ColumnOrName) -> Column:
    return as_column(cents).cast("decimal(20,0)") * lit(Decimal("0.01"))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the exact ratio of two integers, rounded once, or null if the denominator is not positive."""
    scale = 10**digits
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return (
        int_div(
            numerator * (2 * scale) + rounding_offset,
            when(denominator > 0, denominator * 2),
        )
        / scale
    )


def exact_sum(value: ColumnOrName) -> Column:
    """Sum values with two decimal places exactly. Returns a double, or null if there are no non-null values."""
    return F.sum(to_hundredths(value)) / 100
