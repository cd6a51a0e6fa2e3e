"""Date and time helpers. All are independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    floor,
    format_string,
    hour,
    lit,
    make_date,
    make_timestamp_ntz,
    month,
    pmod,
    substring,
    substring_index,
    when,
    year,
)

from lendlake.functions import ColumnOrName, column

# Default as-of date for ages, recency and loan snapshots. Jobs can override it.
REPORTING_DATE = date(2024, 12, 31)


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)


def month_number(day: ColumnOrName) -> Column:
    """Return the months since year 0. Differences count month boundaries: January 31 to February 1 is one month."""
    return year(day) * 12 + month(day) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month identified by a :func:`month_number` value."""
    return make_date(
        floor(column(month_index) / 12).cast("int"),
        pmod(month_index, lit(12)) + 1,
        lit(1),
    )


def month_label(day: ColumnOrName) -> Column:
    return format_string("%04d-%02d", year(day), month(day))


def age_in_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed 365-day years."""
    return floor(datediff(lit(as_of), birth_date) / 365).cast("int")


def parse_date_strict(text: ColumnOrName) -> Column:
    """Parse a date in exactly yyyy-MM-dd format, year 1 or later. Return null for anything else."""
    return when(
        column(text).rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"),
        column(text).try_cast("date"),
    )


# Spark's date_format and date_trunc convert a TIMESTAMP_NTZ through the session time zone, which shifts
# times that fall in a daylight-saving gap. The next two functions avoid that conversion.


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a TIMESTAMP_NTZ as HH:mm:ss, dropping fractional seconds."""
    return substring(substring_index(column(timestamp).cast("string"), " ", -1), 1, 8)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    day = column(timestamp).cast("date")
    return make_timestamp_ntz(
        year(day), month(day), dayofmonth(day), hour(timestamp), lit(0), lit(0)
    )
