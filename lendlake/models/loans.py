"""Loan outcome models, based on features known at disbursement.

Loans are split by disbursement date to mirror production use: the oldest form the training set, the next form the test
set, and the newest, whose outcome is not yet known, are only scored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    log1p,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from lendlake.functions import first_match
from lendlake.functions.credit import DEFAULT_CREDIT_SCORE, clamp_score
from lendlake.models.learning import TEST, TRAIN, with_probability
from lendlake.operators.joins import join_static_dimension, skew_aware_join
from lendlake.operators.picking import SNAPSHOT_ORDER
from lendlake.sources.warehouse import Source, Warehouse, open_warehouse

# Disbursement date range of the test set, inclusive.
TEST_PERIOD = (date(2023, 7, 1), date(2023, 12, 31))

_DISBURSEMENT_COLUMNS = (
    "disbursed_date_sk",
    "customer_sk",
    "product_sk",
    "channel_sk",
    "principal",
    "annual_rate",
    "term_days",
    "is_refinanced",
)


def _build_labeled_examples(
    warehouse: Warehouse, outcome: Column, test_period: tuple[date, date]
) -> DataFrame:
    """Return one row per loan from its first snapshot, labeled 1 if any snapshot matches ``outcome``."""
    loans = (
        join_static_dimension(
            warehouse.loans,
            warehouse.calendar,
            "date_sk",
            col("cal_date").alias("snapshot_on"),
            how="left",
        )
        .groupBy("loan_id")
        .agg(
            min_by(struct(*_DISBURSEMENT_COLUMNS), struct(*SNAPSHOT_ORDER)).alias(
                "first"
            ),
            F.max(when(outcome, 1).otherwise(0)).alias("label"),
        )
        .select("loan_id", "label", "first.*")
    )
    test_start, test_end = test_period
    split = first_match(
        {TRAIN: col("cal_date") < test_start, TEST: col("cal_date") <= test_end},
        otherwise="score",
    )
    loans = warehouse.dated(loans, split.alias("data_split"), on="disbursed_date_sk")
    borrowers = warehouse.customers.select(
        "customer_sk", "credit_score", "risk_level", "segment"
    )
    return skew_aware_join(
        loans, borrowers, "customer_sk", spread_by="loan_id", skew_of=warehouse.loans
    )


def _predict(
    warehouse: Warehouse,
    outcome: Column,
    test_period: tuple[date, date],
    model_folder: str | None,
) -> DataFrame:
    numeric_features = {
        "log_principal": log1p(greatest("principal", lit(0))),
        "log_term": log1p(greatest("term_days", lit(0))),
        "log_rate": log1p(greatest("annual_rate", lit(0))),
        "refinanced": col("is_refinanced"),
        "score": coalesce(clamp_score("credit_score"), lit(DEFAULT_CREDIT_SCORE)),
        "unscored": isnull("credit_score"),
    }
    categorical_features = {
        "product": col("product_sk"),
        "channel": col("channel_sk"),
        "risk": col("risk_level"),
        "segment": lower(trim("segment")),
    }
    scored = with_probability(
        _build_labeled_examples(warehouse, outcome, test_period),
        numeric_features,
        categorical_features,
        model_folder,
    )
    return scored.select("loan_id", "data_split", "label", "probability")


def write_off_model(
    spark: SparkSession,
    source: Source,
    test_period: tuple[date, date] = TEST_PERIOD,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each loan's probability of being written off."""
    return _predict(
        open_warehouse(spark, source), col("is_written_off"), test_period, model_folder
    )


def prepayment_model(
    spark: SparkSession,
    source: Source,
    test_period: tuple[date, date] = TEST_PERIOD,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each loan's probability of being repaid in full before maturity."""
    is_prepaid = (
        (col("balance") == 0)
        & ~col("is_written_off")
        & (col("snapshot_on") < col("maturity_date"))
    )
    return _predict(
        open_warehouse(spark, source), is_prepaid, test_period, model_folder
    )
