"""Delinquency reports: overdue balances by customer segment and days past due (DPD), and their trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, lit, when

from lendlake.functions import first_match
from lendlake.functions.arithmetic import (
    percent,
    percent_change,
    ratio,
    share_of_total,
    total,
    truncated_mean,
)
from lendlake.functions.dates import month_number
from lendlake.functions.text import full_name
from lendlake.operators.joins import join_static_dimension, skew_aware_join
from lendlake.operators.ordering import with_lag_lead
from lendlake.sources.warehouse import Source, Warehouse, open_warehouse

# The delinquency buckets of the portfolio report, as inclusive DPD ranges. Anything else is severe.
DPD_STAGES = {"early": (0, 30), "middle": (31, 60), "late": (61, 90)}


def delinquency_by_segment(
    spark: SparkSession, source: Source, low_band: tuple[int, int] = (20, 50)
) -> DataFrame:
    """Return the overdue share of the balance and the share of ever-delinquent loans per customer segment.

    A segment is labelled ``low`` only if its delinquent loan count is within ``low_band``; lower counts are also
    labelled ``high``.
    """
    warehouse = open_warehouse(spark, source)
    segments = warehouse.customers.select("customer_sk", "segment")
    loan_totals = (
        skew_aware_join(
            warehouse.loans,
            segments,
            "customer_sk",
            spread_by="snapshot_sk",
            how="inner",
        )
        .groupBy("segment", "loan_id")
        .agg(total("overdue"), total("balance"), F.max("dpd").alias("worst_dpd"))
    )
    delinquent_count = count_if(col("worst_dpd") > 0)
    loan_count = count("*")
    return loan_totals.groupBy("segment").agg(
        ratio(F.sum("overdue"), F.sum("balance")).alias("delinquency_rate"),
        delinquent_count.alias("delinquent_loans"),
        loan_count.alias("total_loans"),
        percent(delinquent_count, loan_count).alias("pct_delinquent"),
        when(delinquent_count.between(*low_band), "low")
        .otherwise("high")
        .alias("delinquency_label"),
    )


def portfolio_by_dpd(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the balance of all snapshots by DPD, and add its share of the total and its delinquency bucket."""
    dpd_bucket = first_match(
        {name: col("dpd").between(*bounds) for name, bounds in DPD_STAGES.items()},
        otherwise="severe",
    )
    return (
        open_warehouse(spark, source)
        .loans.groupBy("dpd")
        .agg(total("balance"))
        .withColumns(
            {"balance_share": share_of_total("balance"), "dpd_bucket": dpd_bucket}
        )
    )


def _aggregate_monthly_dpd(
    warehouse: Warehouse, product_type: str, group_col: str, avg_dpd: Column
) -> DataFrame:
    products = warehouse.products.filter(col("product_type") == product_type)
    snapshots = warehouse.dated(
        join_static_dimension(warehouse.loans, products, "product_sk", group_col),
        "cal_year",
        "cal_month",
    )
    return snapshots.groupBy(group_col, "cal_year", "cal_month").agg(
        avg_dpd.alias("avg_dpd")
    )


def dpd_monthly_trend(
    spark: SparkSession, source: Source, product_type: str = "loan", months: int = 3
) -> DataFrame:
    """Return the monthly average DPD for a product type and its moving average, both truncated to whole days."""
    avg_dpd = truncated_mean(F.sum("dpd"), count("dpd"))
    monthly_dpd = _aggregate_monthly_dpd(
        open_warehouse(spark, source), product_type, "product_type", avg_dpd
    )
    window = (
        Window.partitionBy("product_type")
        .orderBy("cal_year", "cal_month")
        .rowsBetween(1 - months, 0)
    )
    return monthly_dpd.withColumn(
        "moving_avg_dpd",
        truncated_mean(F.sum("avg_dpd").over(window), count("*").over(window)),
    )


def dpd_monthly_trend_corrected(
    spark: SparkSession, source: Source, product_type: str = "loan", months: int = 3
) -> DataFrame:
    """Return the monthly average DPD per product and its moving average, without truncation."""
    monthly_dpd = _aggregate_monthly_dpd(
        open_warehouse(spark, source), product_type, "product_name", avg("dpd")
    )
    window = (
        Window.partitionBy("product_name")
        .orderBy("cal_year", "cal_month")
        .rowsBetween(1 - months, 0)
    )
    return monthly_dpd.withColumn("moving_avg_dpd", avg("avg_dpd").over(window))


def _build_lagged_dpd(warehouse: Warehouse) -> DataFrame:
    """Return each delinquent loan's DPD per snapshot date and current customer name, with the two previous values."""
    customer_names = warehouse.current_customers.select("customer_sk", full_name())
    snapshots = skew_aware_join(
        warehouse.loans,
        customer_names,
        "customer_sk",
        spread_by="snapshot_sk",
        how="inner",
    )
    daily_dpd = (
        warehouse.dated(
            snapshots, col("cal_date").alias("snapshot_on"), "cal_year", "cal_month"
        )
        .groupBy("loan_id", "snapshot_on", "full_name", "cal_year", "cal_month")
        .agg(truncated_mean(F.sum("dpd"), count("dpd")).alias("dpd"))
    )
    return with_lag_lead(
        daily_dpd,
        key="loan_id",
        order=["snapshot_on", "full_name"],
        value=col("dpd"),
        offsets={"prev_dpd": -1, "prev2_dpd": -2},
        skew_of=warehouse.loans,
    ).filter((col("dpd") > 0) & col("prev2_dpd").isNotNull())


def _escalation_category() -> Column:
    dpd = col("dpd")
    prev_dpd = col("prev_dpd")
    prev2_dpd = col("prev2_dpd")
    return first_match(
        {
            "worsened": (dpd > prev_dpd) & (prev_dpd > prev2_dpd),
            "decreased": (dpd < prev_dpd) & (prev_dpd > prev2_dpd),
            "volatile": (dpd > prev_dpd) & (prev_dpd < prev2_dpd),
            "first_increase": (dpd > prev_dpd) & (prev_dpd == prev2_dpd),
        },
        otherwise="no_growth",
    )


def dpd_escalation(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each delinquent loan's DPD trend over three consecutive snapshots."""
    return _build_lagged_dpd(open_warehouse(spark, source)).withColumn(
        "category", _escalation_category()
    )


def dpd_escalation_corrected(
    spark: SparkSession, source: Source, months: int = 3
) -> DataFrame:
    """Return the watch list: snapshots in the calendar's last ``months`` months where DPD rose twice in a row."""
    warehouse = open_warehouse(spark, source)
    _, last_day = warehouse.calendar_span()
    is_recent = month_number(lit(last_day)) - month_number("snapshot_on") < months
    return (
        _build_lagged_dpd(warehouse)
        .filter(is_recent & (_escalation_category() == "worsened"))
        .drop("cal_year", "cal_month")
    )


def _aggregate_quarterly_totals(warehouse: Warehouse) -> DataFrame:
    snapshots = warehouse.dated(warehouse.loans, "cal_year", "cal_quarter")
    return snapshots.groupBy("cal_year", "cal_quarter").agg(
        total("overdue"), total("balance")
    )


def quarterly_delinquency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the overdue amount and balance per quarter. The change in overdue amount resets each year."""
    prev_overdue = lag("overdue").over(
        Window.partitionBy("cal_year").orderBy("cal_quarter")
    )
    quarterly_totals = _aggregate_quarterly_totals(open_warehouse(spark, source))
    return quarterly_totals.withColumn(
        "change_pct", percent_change("overdue", prev_overdue)
    )


def quarterly_delinquency_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quarterly delinquency rate and the change in overdue amount, including across year boundaries."""
    prev_overdue = lag("overdue").over(Window.orderBy("cal_year", "cal_quarter"))
    return _aggregate_quarterly_totals(open_warehouse(spark, source)).withColumns(
        {
            "delinquency_rate": ratio("overdue", "balance"),
            "change_pct": percent_change("overdue", prev_overdue),
        }
    )
