"""Vintage analysis: the performance of monthly loan cohorts by loan age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from lendlake.functions.arithmetic import ratio, total
from lendlake.functions.dates import month_label, month_number, month_start
from lendlake.sources.warehouse import Source, Warehouse, open_warehouse


def _get_snapshots_with_months(warehouse: Warehouse) -> DataFrame:
    """Join loan snapshots to the calendar dimension twice, adding ``snapshot_month`` and ``disbursed_month``."""
    month = month_number("cal_date")
    snapshots = warehouse.dated(warehouse.loans, month.alias("snapshot_month"))
    return warehouse.dated(
        snapshots, month.alias("disbursed_month"), on="disbursed_date_sk"
    )


def _aggregate_delinquency_by_age(warehouse: Warehouse, cohort_col: str) -> DataFrame:
    return (
        _get_snapshots_with_months(warehouse)
        .groupBy("disbursed_month", "snapshot_month")
        .agg(total("overdue"), total("balance"))
        .select(
            month_label(month_start(cohort_col)).alias("cohort_month"),
            (col("snapshot_month") - col("disbursed_month")).alias("age_months"),
            "overdue",
            "balance",
            ratio("overdue", "balance").alias("delinquency_rate"),
        )
    )


def vintage_delinquency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delinquency rate by loan age, labelled with the snapshot month."""
    return _aggregate_delinquency_by_age(
        open_warehouse(spark, source), "snapshot_month"
    ).drop("overdue", "balance")


def vintage_delinquency_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return true vintage curves: the delinquency rate by loan age, labelled with the disbursement month."""
    return _aggregate_delinquency_by_age(
        open_warehouse(spark, source), "disbursed_month"
    )


def vintage_write_off_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return each monthly cohort's cumulative write-off rate at every loan age up to the end of the calendar."""
    warehouse = open_warehouse(spark, source)
    _, last_day = warehouse.calendar_span()
    loan_counts = (
        _get_snapshots_with_months(warehouse)
        .groupBy("loan_id")
        .agg(
            F.min("disbursed_month").alias("cohort"),
            F.min(when(col("is_written_off"), col("snapshot_month"))).alias(
                "write_off_month"
            ),
        )
        .groupBy("cohort", "write_off_month")
        .agg(count("*").alias("loans"))
    )
    written_off_count = when(
        col("write_off_month") <= col("month"), col("loans")
    ).otherwise(0)
    return (
        loan_counts.withColumn(
            "month", explode(sequence("cohort", month_number(lit(last_day))))
        )
        .groupBy(
            month_label(month_start("cohort")).alias("cohort_month"),
            (col("month") - col("cohort")).alias("age_months"),
        )
        .agg(
            F.sum("loans").alias("cohort_loans"),
            F.sum(written_off_count).alias("written_off_loans"),
        )
        .withColumn("write_off_rate", ratio("written_off_loans", "cohort_loans"))
    )
