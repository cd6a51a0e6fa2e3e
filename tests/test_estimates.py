"""Check that approximate reports stay within their documented error bounds of the exact results."""

import pytest

from lendlake.definitions import get_sql_definition
from lendlake.reports import estimates
from tests.builders import write_extract
from tests.comparison import assert_same_table, connect
from tests.hostile import generate_adversarial_rows


@pytest.fixture(params=["sample", "hostile"])
def folder(request, data_dir, tmp_path):
    return (
        str(data_dir / "sf0.1")
        if request.param == "sample"
        else write_extract(tmp_path, **generate_adversarial_rows())
    )


def get_reference_sql(name: str) -> str:
    return get_sql_definition(estimates.approx_rfm_scores, name)


def test_active_customers(spark, folder):
    months = (
        connect(folder).sql(get_reference_sql("paying_customers_by_month")).fetchall()
    )
    approx_rows = estimates.approx_active_customers(spark, folder).collect()
    result = {row.cal_year * 12 + row.cal_month: row for row in approx_rows}
    assert {month: row.txn_count for month, row in result.items()} == {
        month: count for month, count, _ in months
    }
    for end_month, row in result.items():
        for estimate, window in (
            (row.active_month, 1),
            (row.active_3_months, 3),
            (row.active_to_date, end_month),
        ):
            exact = len(
                {
                    customer
                    for month, _, ids in months
                    if end_month - window < month <= end_month
                    for customer in ids
                }
            )
            assert estimate == pytest.approx(exact, rel=0.03, abs=2)


def test_response_percentiles(spark, folder):
    groups = (
        connect(folder)
        .sql(get_reference_sql("response_times_by_channel_month"))
        .fetchall()
    )
    result = {
        row[:3]: row
        for row in estimates.approx_response_percentiles(spark, folder).collect()
    }
    assert len(result) == len(groups)
    for *key, times in groups:
        row = result[tuple(key)]
        assert row.txn_count == len(times)
        for name, quantile in estimates.RESPONSE_PERCENTILES.items():
            assert row[name] in times
            assert sum(time < row[name] for time in times) <= (quantile + 0.002) * len(
                times
            )
            assert sum(time <= row[name] for time in times) >= (quantile - 0.002) * len(
                times
            )


def test_rfm_scores(spark, folder):
    result = estimates.approx_rfm_scores(spark, folder).toArrow()
    assert_same_table(
        result.select(range(4)),
        connect(folder).sql(get_reference_sql("rfm_by_customer")).to_arrow_table(),
    )
    customers = result.to_pandas()
    tertile_size = len(customers) / 3
    for score, measure in (
        ("r_score", "recency"),
        ("f_score", "frequency"),
        ("m_score", "monetary"),
    ):
        rank = (
            customers[measure]
            .astype(float)
            .rank(method="min", ascending=measure == "recency")
            - 1
        )
        assert customers[score].groupby(rank).nunique().eq(1).all()
        assert customers[score].groupby(rank).first().is_monotonic_increasing
        near_boundary = (
            rank - tertile_size * (rank / tertile_size).round().clip(1, 2)
        ).abs() <= 0.002 * len(customers) + 1
        assert (customers[score].eq(rank // tertile_size + 1) | near_boundary).all()
