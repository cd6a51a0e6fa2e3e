"""Extend the calendar dimension so that it covers upcoming fact dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake import tables
from lendlake.loads.load import LoadContext, loading
from lendlake.operators.calendar import build_calendar
from lendlake.operators.constraints import conform_to_schema
from lendlake.operators.joins import join_static_dimension

FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2025, 12, 31)


def extend_calendar(load: LoadContext, first_day: date, last_day: date) -> DataFrame:
    """Append and return the dates in the range that are missing from the calendar. Existing rows are unchanged."""
    missing_days = join_static_dimension(
        build_calendar(load.spark, first_day, last_day),
        load.calendar,
        "cal_date",
        how="left_anti",
    )
    return load.append(
        tables.CALENDAR, conform_to_schema(missing_days, tables.CALENDAR)
    )


def calendar_extend(
    spark: SparkSession,
    source: str,
    location: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Add the missing days to the calendar, with their week, holiday and payday attributes."""
    with loading(spark, location, dry_run_from=source) as load:
        added_days = extend_calendar(load, first_day, last_day)
    return added_days.drop("holiday_name")
