"""Test models for label correctness, holdout performance and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from lendlake import Warehouse, open_warehouse, tables
from lendlake.definitions import get_sql_definition
from lendlake.models import MODELS, customers, loans
from lendlake.models.learning import with_probability
from lendlake.reports.estimates import approx_rfm_scores
from tests.builders import rows_from_columns, write_extract
from tests.comparison import assert_same_table, connect
from tests.hostile import generate_adversarial_rows


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.1")


def assert_matches_sql(result_df, sql: str, folder: str) -> pd.DataFrame:
    """Assert that all columns except the last match the SQL output, and return the result as a pandas DataFrame."""
    table = result_df.toArrow()
    assert_same_table(
        table.select(range(table.num_columns - 1)),
        connect(folder).sql(sql).to_arrow_table(),
    )
    return table.to_pandas()


def assert_predictive_performance(scored_df: pd.DataFrame, least_area: float) -> None:
    assert scored_df.probability.between(0, 1).all()
    test_df = scored_df[scored_df.data_split == "test"]
    positives = test_df.label.sum()
    negatives = (1 - test_df.label).sum()
    rank_sum = test_df.probability.rank()[test_df.label == 1].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= least_area
    assert test_df.probability.mean() == pytest.approx(test_df.label.mean(), abs=0.04)


@pytest.mark.parametrize("outcome", ["write_off", "prepayment"])
def test_loan_models(spark, sample, outcome):
    model = MODELS[f"{outcome}_model"]
    assert_predictive_performance(
        assert_matches_sql(
            model(spark, sample), get_sql_definition(model, f"{outcome}_labels"), sample
        ),
        least_area=0.83,
    )


def test_churn_model(spark, sample, extract, tmp_path):
    labels_sql = get_sql_definition(customers.churn_model, "churn_labels")
    model_path = str(tmp_path / "model")
    assert_predictive_performance(
        assert_matches_sql(
            customers.churn_model(spark, sample, model_folder=model_path),
            labels_sql,
            sample,
        ),
        least_area=0.73,
    )
    new_customer_source = extract(fact_transactions=[{"date_sk": 20240930}] * 50)
    assert (
        customers.churn_model(spark, new_customer_source, model_folder=model_path)
        .first()
        .probability
        < 0.1
    )


def test_rare_categories_get_a_weight(spark):
    train_df = spark.range(1200).selectExpr(
        "id % 300 as kind", "id % 2 as label", "'train' as data_split"
    )
    scored_df = with_probability(train_df, {}, {"kind": col("kind")})
    assert scored_df.where("abs(probability - label) > 0.3").isEmpty()


def test_value_model(spark, sample):
    labels_sql = get_sql_definition(
        customers.customer_value_model, "commission_after_cutoff"
    )
    scored_df = assert_matches_sql(
        customers.customer_value_model(spark, sample), labels_sql, sample
    )
    actual = scored_df.actual_commission.astype(float)
    predicted = scored_df.predicted_commission
    is_test = scored_df.data_split == "test"
    assert actual[is_test].rank().corr(predicted[is_test].rank()) >= 0.68
    assert (actual - predicted)[is_test].abs().mean() < 0.6 * (
        actual[is_test] - actual[~is_test].mean()
    ).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_rfm_clusters_are_compact_and_ordered_by_monetary_value(spark, data_dir, scale):
    folder = str(data_dir / scale)
    rfm_sql = get_sql_definition(approx_rfm_scores, "rfm_by_customer")
    clusters_df = assert_matches_sql(
        customers.rfm_clusters(spark, folder), rfm_sql, folder
    )
    monetary = clusters_df.monetary.astype(float)
    assert list(
        monetary.groupby(clusters_df.cluster_no)
        .mean()
        .sort_values(ascending=False)
        .index
    ) == [1, 2, 3]
    points = np.column_stack(
        [
            clusters_df.recency,
            np.log1p(clusters_df.frequency),
            np.log1p(monetary.clip(lower=0)),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [
            points[clusters_df.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in (1, 2, 3)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(clusters_df)), clusters_df.cluster_no - 1
    ]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 0.5 * (points**2).sum()


def build_warehouse_with_modified_fact(
    spark, folder: str, fact_table, transform
) -> Warehouse:
    original = open_warehouse(spark, folder)
    return Warehouse(
        lambda table: (
            transform(original.table(table))
            if table is fact_table
            else original.table(table)
        )
    )


def assert_same_scores(left_df, right_df) -> None:
    left_scores, right_scores = (
        {row[:2]: row[-1] for row in df.collect()} for df in (left_df, right_df)
    )
    assert left_scores == pytest.approx(right_scores, rel=1e-4)


def test_later_loan_outcomes_do_not_leak_into_scores(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    flipped_label = col("is_written_off") != (col("disbursed_date_sk") >= 20230701)
    modified_warehouse = build_warehouse_with_modified_fact(
        spark,
        folder,
        tables.LOANS,
        lambda df: df.withColumn("is_written_off", flipped_label),
    )
    assert_same_scores(
        loans.write_off_model(spark, folder),
        loans.write_off_model(spark, modified_warehouse),
    )


@pytest.mark.parametrize(
    ("name", "cutoff"), [("churn_model", 20240930), ("customer_value_model", 20240630)]
)
def test_payments_after_test_cutoff_do_not_leak_into_scores(
    spark, data_dir, name, cutoff
):
    folder = str(data_dir / "sf0.01")
    modified_warehouse = build_warehouse_with_modified_fact(
        spark,
        folder,
        tables.TRANSACTIONS,
        lambda df: df.where(col("date_sk") <= cutoff),
    )
    assert_same_scores(
        MODELS[name](spark, folder), MODELS[name](spark, modified_warehouse)
    )


_DEGENERATE_DATASETS = {
    "none": {},
    "one_subject": {
        "fact_transactions": rows_from_columns(
            date_sk=[20231201, 20240601, 20240901], commission=[1, 1, 1]
        ),
        "fact_loans": [
            {"disbursed_date_sk": 20230110, "customer_sk": 9, "is_written_off": True}
        ],
    },
    "hostile": generate_adversarial_rows(),
}


@pytest.mark.parametrize("data", _DEGENERATE_DATASETS)
@pytest.mark.parametrize("name", MODELS)
def test_degenerate_data_produces_finite_scores(spark, tmp_path, name, data):
    scores = [
        row[-1]
        for row in MODELS[name](
            spark, write_extract(tmp_path, **_DEGENERATE_DATASETS[data])
        ).collect()
    ]
    assert bool(scores) == (data != "none")
    assert np.isfinite(np.array(scores, dtype=float)).all()


def test_scoring_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    train_df = spark.range(20).selectExpr(
        "id", "double(id >= 10) as label", "'train' as data_split"
    )
    scored_rows = (
        with_probability(train_df, {"size": col("id")})
        .select("label", "probability")
        .collect()
    )
    assert [round(row.probability) for row in scored_rows] == [
        row.label for row in scored_rows
    ]
