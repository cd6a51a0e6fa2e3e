"""Ratios and means. Monetary amounts are summed as exact decimals and divided once; division by zero returns null."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, nullifzero, try_divide, when

from lendlake.functions import ColumnOrName, column

MONEY = "decimal(24,2)"
PRECISE_MONEY = "decimal(24,4)"


def total(name: str, result_type: str = MONEY) -> Column:
    """Sum a column and alias the result to the same name."""
    return F.sum(name).cast(result_type).alias(name)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(column(part) * 100, whole)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    return percent(column(current) - column(previous), previous)


def share_of_total(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for aggregated report rows, not fact tables."""
    return ratio(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def truncated_mean(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean of integers, truncated toward zero."""
    return call_function("div", column(amount), nullifzero(count)).cast("int")


def rounded_percent_change(
    current: ColumnOrName, previous: ColumnOrName, places: int = 0
) -> Column:
    """Return the percent change between two decimals, rounding ties away from zero.

    Decimal division has limited scale, so it can round 0.4999999 up to 0.5. Subtracting the remainder first
    makes the division exact.
    """
    change = column(current) - column(previous)
    base = nullifzero(previous)
    divisor = F.abs(base) * 2
    dividend = F.abs(change) * (200 * 10**places) + F.abs(base)
    quotient = ((dividend - dividend % divisor) / divisor).cast("decimal(30,0)")
    return when((change < 0) != (base < 0), -quotient).otherwise(quotient) / 10**places
