"""Build the calendar dimension."""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from dateutil.easter import easter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    isnotnull,
    last_day,
    lit,
    quarter,
    weekday,
    weekofyear,
)

from lendlake import tables
from lendlake.functions.dates import date_key
from lendlake.operators.constraints import conform_to_schema
from lendlake.operators.joins import join_static_dimension
from lendlake.runtime import create_small_df

# Peru's public holidays, keyed by (month, day) or by the number of days before Easter Sunday.
FIXED_HOLIDAYS = {
    (1, 1): "New Year's Day",
    (5, 1): "Labour Day",
    (6, 29): "Saint Peter and Saint Paul",
    (7, 28): "Independence Day",
    (7, 29): "Day after Independence Day",
    (8, 30): "Saint Rose of Lima",
    (10, 8): "Battle of Angamos",
    (11, 1): "All Saints' Day",
    (12, 8): "Immaculate Conception",
    (12, 25): "Christmas Day",
}
EASTER_HOLIDAYS = {3: "Maundy Thursday", 2: "Good Friday"}

MID_MONTH_PAYDAY = 15


def public_holidays(year: int) -> dict[date, str]:
    fixed = {
        date(year, month, day): name for (month, day), name in FIXED_HOLIDAYS.items()
    }
    return fixed | {
        easter(year) - timedelta(days): name for days, name in EASTER_HOLIDAYS.items()
    }


def build_calendar(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    get_holidays: Callable[[int], Mapping[date, str]] = public_holidays,
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date`` inclusive. ``get_holidays`` is called per year."""
    holidays = [
        item
        for year in range(start_date.year, end_date.year + 1)
        for item in get_holidays(year).items()
    ]
    dates_df = spark.range(
        max((end_date - start_date).days + 1, 0), numPartitions=1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias("cal_date"))
    cal_date = col("cal_date")
    is_month_end = cal_date == last_day(cal_date)
    attributes = {
        "date_sk": date_key(cal_date),
        "cal_year": F.year(cal_date),
        "cal_quarter": quarter(cal_date),
        "cal_month": F.month(cal_date),
        "month_name": date_format(cal_date, "MMMM"),
        "iso_week": weekofyear(cal_date),
        "day_of_month": dayofmonth(cal_date),
        "weekday_no": weekday(cal_date) + 1,
        "day_name": date_format(cal_date, "EEEE"),
        "is_weekend": weekday(cal_date) >= 5,
        "is_holiday": isnotnull("holiday_name"),
        "is_payday": is_month_end | (dayofmonth(cal_date) == MID_MONTH_PAYDAY),
        "is_month_end": is_month_end,
    }
    holidays_df = create_small_df(spark, holidays, "cal_date date, holiday_name string")
    dates_df = join_static_dimension(
        dates_df, holidays_df, "cal_date", "holiday_name", how="left"
    )
    return conform_to_schema(dates_df.withColumns(attributes), tables.CALENDAR)
