"""Customer behaviour reports: RFM segmentation, retention, churn and reactivation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    month,
    struct,
    when,
    year,
    zeroifnull,
)

from lendlake.functions import first_match
from lendlake.functions.arithmetic import MONEY, percent, total
from lendlake.functions.dates import (
    REPORTING_DATE,
    age_in_years,
    month_number,
    month_start,
)
from lendlake.functions.payments import is_success
from lendlake.functions.text import full_name
from lendlake.operators.activity import (
    REACTIVATION_GAP_DAYS,
    build_activity_blocks,
    find_reactivations,
    rfm_by_version,
)
from lendlake.operators.joins import (
    broadcast_or_sort_merge,
    join_static_dimension,
    join_for_aggregation,
    skew_aware_join,
)
from lendlake.operators.ordering import with_ntiles
from lendlake.operators.picking import (
    get_earliest_snapshots,
    last_per_key,
    get_latest_snapshots,
)
from lendlake.reports.presentation import format_report
from lendlake.sources.warehouse import Source, Warehouse, open_warehouse
from lendlake.tables import TRANSACTIONS


def _get_customer_names(warehouse: Warehouse) -> DataFrame:
    return broadcast_or_sort_merge(
        warehouse.customers.select("customer_sk", full_name())
    )


def _build_rfm_segments(warehouse: Warehouse, as_of: date, direction: int) -> DataFrame:
    rfm_metrics = rfm_by_version(
        warehouse.dated(warehouse.successful_transactions, "cal_date"), as_of
    )
    customers = _get_customer_names(warehouse).join(rfm_metrics, "customer_sk")
    scores = {
        "r_score": col("recency"),
        "f_score": col("frequency") * direction,
        "m_score": col("monetary") * direction,
    }
    worst_score = greatest(*scores)
    tier = first_match(
        {"GOLDEN": worst_score == 1, "SILVER": worst_score == 2}, otherwise="BRONZE"
    )
    return with_ntiles(customers, scores, tiebreak="customer_sk", tiles=3).withColumn(
        "rfm_segment", tier
    )


def rfm_segments(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Segment customer versions by terciles of recency, frequency and monetary value, all sorted ascending.

    As a result, the golden tier is the most recent but the least active. :func:`rfm_segments_corrected` reverses the
    frequency and monetary order.
    """
    return _build_rfm_segments(open_warehouse(spark, source), as_of, direction=1)


def rfm_segments_corrected(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Segment customer versions so that the golden tier is the most recent, most frequent and highest spending."""
    return _build_rfm_segments(open_warehouse(spark, source), as_of, direction=-1)


def cohort_retention(
    spark: SparkSession, source: Source, max_months: int = 12
) -> DataFrame:
    """Return the percentage of current customers in each registration cohort who pay in that and each later month."""
    warehouse = open_warehouse(spark, source)
    cohort_members = warehouse.current_customers.select(
        "customer_sk", month_number("registered_on").alias("cohort")
    )
    active_counts = (
        warehouse.dated(
            warehouse.successful_transactions, month_number("cal_date").alias("month")
        )
        .select("customer_sk", "month")
        .distinct()
        .join(broadcast_or_sort_merge(cohort_members), "customer_sk")
        .groupBy("cohort", (col("month") - col("cohort")).alias("month_offset"))
        .agg(count("*").alias("active_customers"))
        .filter(col("month_offset").between(0, max_months))
    )
    cohort_sizes = cohort_members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    return active_counts.join(cohort_sizes, "cohort").select(
        year(month_start("cohort")).alias("cohort_year"),
        month(month_start("cohort")).alias("cohort_month"),
        "month_offset",
        "active_customers",
        "cohort_size",
        percent("active_customers", "cohort_size").alias("retention_pct"),
    )


def _count_monthly_transactions(warehouse: Warehouse) -> DataFrame:
    """Count transactions of any status per customer version and month, giving at most a few dozen rows per customer."""
    transactions = warehouse.dated(
        warehouse.transactions, month_number("cal_date").alias("month")
    )
    return transactions.groupBy("customer_sk", "month").agg(count("*").alias("txns"))


def churn_risk(
    spark: SparkSession, source: Source, min_txns: int = 2, streak: int = 3
) -> DataFrame:
    """Return the final month of each customer's latest active streak. Months without transactions are skipped."""
    warehouse = open_warehouse(spark, source)
    streak_window = (
        Window.partitionBy("customer_sk").orderBy("month").rowsBetween(1 - streak, 0)
    )
    latest_streaks = (
        _count_monthly_transactions(warehouse)
        .withColumn(
            "active_months", count_if(col("txns") >= min_txns).over(streak_window)
        )
        .filter(col("active_months") == streak)
        .groupBy("customer_sk")
        .agg(month_start(F.max("month")).alias("streak_month"))
    )
    return latest_streaks.join(_get_customer_names(warehouse), "customer_sk").select(
        "customer_sk", "full_name", "streak_month"
    )


def churn_risk_corrected(
    spark: SparkSession, source: Source, min_txns: int = 2, streak: int = 3
) -> DataFrame:
    """Return customers who fell below ``min_txns`` in the month after a streak of consecutive active months."""
    warehouse = open_warehouse(spark, source)
    _, last_day = warehouse.calendar_span()
    month_window = Window.partitionBy("customer_sk").orderBy("month")
    broken_streaks = (
        _count_monthly_transactions(warehouse)
        .withColumns(
            {
                "active_months": count_if(col("txns") >= min_txns).over(
                    month_window.rangeBetween(1 - streak, 0)
                ),
                "next_month_txns": zeroifnull(
                    F.max("txns").over(month_window.rangeBetween(1, 1))
                ),
            }
        )
        .filter((col("active_months") == streak) & (col("next_month_txns") < min_txns))
        .filter(col("month") < month_number(lit(last_day)))
    )
    return broken_streaks.join(_get_customer_names(warehouse), "customer_sk").select(
        "customer_sk",
        month_start("month").alias("streak_month"),
        "full_name",
        "next_month_txns",
    )


def reactivated_customers(
    spark: SparkSession, source: Source, min_gap_days: int = REACTIVATION_GAP_DAYS
) -> DataFrame:
    """Return successful transactions that ended a long period of inactivity, with the reactivation channel."""
    warehouse = open_warehouse(spark, source)
    transactions = warehouse.dated(
        join_static_dimension(
            warehouse.successful_transactions, warehouse.channels, "channel_sk"
        ),
        col("cal_date").alias("first_day"),
        col("cal_date").alias("last_day"),
    )
    first_channel = min_by("channel_sk", struct("first_day", "txn_id", "txn_sk")).alias(
        "channel_sk"
    )
    activity_blocks = build_activity_blocks(
        transactions, "customer_sk", min_gap_days, first_channel
    )
    reactivations = find_reactivations(
        activity_blocks, "customer_sk", min_gap_days, "channel_sk"
    )
    return join_static_dimension(
        reactivations, warehouse.channels, "channel_sk", "channel_name"
    ).drop("channel_sk")


def channel_usage_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Count successful transactions per customer segment and channel, with their percentage of the overall total."""
    warehouse = open_warehouse(spark, source)
    segments = warehouse.customers.select("customer_sk", "segment")
    transactions = join_for_aggregation(
        warehouse.successful_transactions, segments, "customer_sk", ["channel_sk"]
    )
    return (
        join_static_dimension(
            transactions, warehouse.channels, "channel_sk", "channel_name"
        )
        .groupBy("segment", "channel_name")
        .agg(F.sum("row_count").alias("txn_count"))
        .withColumn(
            "usage_pct",
            percent("txn_count", F.sum("txn_count").over(Window.partitionBy())),
        )
    )


def channel_usage_localized(spark: SparkSession, source: Source) -> DataFrame:
    """Return the channel usage report sorted for presentation, with percentages in Spanish number format."""
    return format_report(
        "channel_usage_by_segment",
        channel_usage_by_segment(spark, source),
        localized=True,
    )


def _filter_open_snapshots(loans: DataFrame) -> DataFrame:
    return loans.filter(
        ~col("is_written_off") & (col("installments_paid") < col("installments_total"))
    )


def _with_recent_activity(
    warehouse: Warehouse, loans: DataFrame, days: int
) -> DataFrame:
    """Add each borrower's count of successful transactions from ``days`` days before the calendar's end onwards."""
    _, last_day = warehouse.calendar_span()
    recent_days = warehouse.calendar.filter(
        col("cal_date") >= last_day - timedelta(days)
    ).select("date_sk")
    txn_counts = (
        warehouse.on_days(TRANSACTIONS, [row.date_sk for row in recent_days.collect()])
        .filter(is_success())
        .groupBy("customer_sk")
        .agg(count("*").alias("txn_count"))
    )
    return skew_aware_join(
        loans, txn_counts, "customer_sk", spread_by="loan_id", skew_of=warehouse.loans
    ).select(
        "loan_id",
        "customer_sk",
        "dpd",
        "state_sk",
        zeroifnull("txn_count").alias("txn_count"),
    )


def low_activity_borrowers(
    spark: SparkSession, source: Source, days: int = 60, min_txns: int = 2
) -> DataFrame:
    """Return the earliest open snapshot of each loan whose customer has low but nonzero recent activity."""
    warehouse = open_warehouse(spark, source)
    loans = get_earliest_snapshots(_filter_open_snapshots(warehouse.loans))
    return _with_recent_activity(warehouse, loans, days).filter(
        col("txn_count").between(1, min_txns - 1)
    )


def low_activity_borrowers_corrected(
    spark: SparkSession, source: Source, days: int = 60, min_txns: int = 2
) -> DataFrame:
    """Return the latest snapshot of each currently open loan whose customer has low or no recent activity."""
    warehouse = open_warehouse(spark, source)
    loans = _filter_open_snapshots(get_latest_snapshots(warehouse.loans))
    return _with_recent_activity(warehouse, loans, days).filter(
        col("txn_count") < min_txns
    )


def customer_profile(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return one row per current customer, with payments and loans aggregated across all of their versions."""
    warehouse = open_warehouse(spark, source)
    payment_totals = (
        warehouse.dated(warehouse.successful_transactions, "cal_date")
        .groupBy("customer_sk")
        .agg(
            count("*").alias("txn_count"),
            total("amount"),
            F.max("cal_date").alias("last_txn_on"),
        )
    )
    loan_totals = (
        last_per_key(
            warehouse.dated(warehouse.loans, "cal_date"),
            ["loan_id"],
            ["cal_date", "snapshot_sk"],
        )
        .groupBy("customer_sk")
        .agg(
            count("*").alias("loan_count"),
            total("balance"),
            F.max("dpd").alias("worst_dpd"),
        )
    )
    current_key = when(col("is_current"), col("customer_sk"))
    return (
        warehouse.customers.join(payment_totals, "customer_sk", "left")
        .join(loan_totals, "customer_sk", "left")
        .groupBy("customer_id")
        .agg(
            F.max(current_key).alias("customer_sk"),
            max_by("segment", current_key).alias("segment"),
            age_in_years(max_by("birth_date", current_key), as_of).alias("age"),
            zeroifnull(F.sum("txn_count")).alias("txn_count"),
            zeroifnull(F.sum("amount")).cast(MONEY).alias("amount"),
            F.max("last_txn_on").alias("last_txn_on"),
            zeroifnull(F.sum("loan_count")).alias("loan_count"),
            zeroifnull(F.sum("balance")).cast(MONEY).alias("balance"),
            F.max("worst_dpd").alias("worst_dpd"),
        )
        .filter(col("customer_sk").isNotNull())
    )
