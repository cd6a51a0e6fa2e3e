"""Test reports against hand-computed results to catch logic errors shared by a report and its SQL definition."""

import pytest

from lendlake import Warehouse, tables
from lendlake.reports import audits, behaviour, portfolio, profitability, risk, vintages
from lendlake.reports.presentation import format_report
from tests.builders import rows_from_columns, frame, values

MONTHLY_DATE_KEYS = [20240110, 20240209, 20240310]


def test_low_delinquency_label_has_lower_and_upper_bounds(spark, extract):
    sizes = [19, 20, 50, 51]
    source = extract(
        dim_customer=rows_from_columns(
            customer_sk=sizes, segment=list(map(str, sizes))
        ),
        fact_loans=[
            {"customer_sk": size, "loan_id": f"L{n}", "dpd": 1}
            for size in sizes
            for n in range(size)
        ],
    )
    labels = values(
        risk.delinquency_by_segment(spark, source),
        "delinquent_loans",
        "delinquency_label",
    )
    assert labels == [(19, "high"), (20, "low"), (50, "low"), (51, "high")]


def test_dpd_buckets(spark, extract):
    buckets = {
        -1: "severe",
        0: "early",
        30: "early",
        31: "middle",
        60: "middle",
        61: "late",
        90: "late",
        91: "severe",
    }
    result_df = risk.portfolio_by_dpd(
        spark, extract(fact_loans=[{"dpd": dpd, "balance": 0} for dpd in buckets])
    )
    assert values(result_df, "dpd", "dpd_bucket", "balance_share") == [
        (*bucket, None) for bucket in buckets.items()
    ]


def test_vintage_labels(spark, extract):
    source = extract(
        fact_loans=[{"disbursed_date_sk": 20240131, "date_sk": 20240201, "balance": 0}]
    )
    assert values(vintages.vintage_delinquency(spark, source)) == [("2024-02", 1, None)]
    assert values(vintages.vintage_delinquency_corrected(spark, source)) == [
        ("2024-01", 1, 0, 0, None)
    ]


def test_write_off_curve_includes_every_loan_age(spark, extract):
    loans = rows_from_columns(
        loan_id=["A", "A", "B"],
        date_sk=[20241005, 20241104, 20241005],
        is_written_off=[False, True, False],
    )
    source = extract(
        fact_loans=[loan | {"disbursed_date_sk": 20241005} for loan in loans]
    )
    curve_df = vintages.vintage_write_off_curve(spark, source)
    assert values(curve_df, "age_months", "write_off_rate") == [
        (0, 0),
        (1, 0.5),
        (2, 0.5),
    ]


def test_dpd_trend_truncates_monthly_and_moving_averages(spark, extract):
    source = extract(
        fact_loans=rows_from_columns(
            date_sk=[20240110, 20240111, 20240510], dpd=[1, 2, 4]
        )
    )
    assert values(
        risk.dpd_monthly_trend(spark, source), "avg_dpd", "moving_avg_dpd"
    ) == [(1, 1), (4, 2)]
    corrected_df = risk.dpd_monthly_trend_corrected(spark, source)
    assert values(corrected_df, "avg_dpd", "moving_avg_dpd") == [(1.5, 1.5), (4, 2.75)]


def test_escalation_categories(spark, extract):
    dpd_histories = {
        "worsened": (5, 10, 20),
        "decreased": (5, 20, 10),
        "volatile": (20, 5, 10),
        "first_increase": (0, 0, 5),
        "no_growth": (30, 20, 10),
    }
    loans = [
        row
        for name in dpd_histories
        for row in rows_from_columns(
            loan_id=[name] * 3, date_sk=MONTHLY_DATE_KEYS, dpd=dpd_histories[name]
        )
    ]
    source = extract(fact_loans=loans)
    categories = values(risk.dpd_escalation(spark, source), "loan_id", "category")
    assert categories == [(name, name) for name in sorted(dpd_histories)]
    assert values(
        risk.dpd_escalation_corrected(spark, source, months=10), "loan_id"
    ) == ["worsened"]
    assert risk.dpd_escalation_corrected(spark, source, months=9).isEmpty()


def test_quarterly_change_across_year_boundary(spark, extract):
    source = extract(
        fact_loans=rows_from_columns(date_sk=[20231210, 20240110], overdue=[100, 150])
    )
    assert values(risk.quarterly_delinquency(spark, source), "change_pct") == [
        None,
        None,
    ]
    assert values(
        risk.quarterly_delinquency_corrected(spark, source), "change_pct"
    ) == [None, 50]


def test_write_off_probability_with_absorbing_state(spark, extract):
    transitions = [(1, 1), (1, 2), (1, 6), (2, 5), (2, 1), (3, 3), (6, 5)]
    loans = [
        {"loan_id": f"L{i}", "date_sk": date_sk, "state_sk": state}
        for i, transition in enumerate(transitions)
        for date_sk, state in zip(MONTHLY_DATE_KEYS, transition)
    ]
    result_df = portfolio.lifetime_write_off_probability(
        spark, extract(fact_loans=loans)
    )
    probabilities = {
        state: probability
        for state, probability in values(result_df, "state_id", "write_off_probability")
        if probability
    }
    assert probabilities == pytest.approx(
        {"current": 1 / 3, "early_arrears": 2 / 3, "written_off": 1}
    )


def test_commission_growth_skips_empty_months(spark, extract):
    source = extract(
        fact_transactions=rows_from_columns(
            date_sk=[20230110, 20240110, 20240510], commission=[200, 300, 400]
        )
    )
    standard_df = profitability.commission_growth(spark, source)
    assert values(standard_df, "commission", "growth_pct") == [
        (200, None),
        (300, 50),
        (400, 33),
    ]
    corrected_df = profitability.commission_growth_corrected(spark, source)
    assert values(corrected_df, "ytd_commission", "growth_pct") == [
        (200, None),
        (300, 50),
        (700, None),
    ]


def test_lifetime_value(spark, extract):
    source = extract(
        dim_customer=[{}, {}],
        fact_transactions=[{"commission": 10}],
        fact_loans=[
            *rows_from_columns(date_sk=MONTHLY_DATE_KEYS, accrued_interest=[0, 5, 10]),
            {"loan_id": "L2", "customer_sk": 2, "accrued_interest": 4},
        ],
    )
    columns = ("customer_sk", "ltv", "segment_avg_ltv")
    assert values(profitability.customer_ltv(spark, source), *columns) == [(1, 25, 25)]
    assert values(profitability.customer_ltv_corrected(spark, source), *columns) == [
        (1, 20, 12),
        (2, 4, 12),
    ]


def test_equal_average_tickets_share_a_rank(spark, extract):
    source = extract(
        fact_transactions=rows_from_columns(
            merchant_sk=[1, 2, 2, 2], amount=["0.10"] * 4
        )
    )
    result_df = profitability.ticket_by_sector_weekday(spark, source)
    assert values(result_df, "ticket_rank", "volume_rank") == [(1, 1), (1, 2)]


def test_rfm_terciles(spark, extract):
    keys = list(range(1, 9))
    source = extract(
        dim_customer=[{}] * 8,
        fact_transactions=rows_from_columns(customer_sk=keys, amount=keys),
    )
    for report, scores in (
        (behaviour.rfm_segments, "11122233"),
        (behaviour.rfm_segments_corrected, "33222111"),
    ):
        assert values(report(spark, source), "customer_sk", "m_score") == list(
            zip(keys, map(int, scores))
        )


def test_retention_counts_offsets_zero_to_twelve(spark, extract):
    source = extract(
        dim_customer=[{"registered_on": "2023-03-31"}] * 4,
        fact_transactions=rows_from_columns(
            date_sk=[20230228, 20230301, 20230302, 20240331, 20240401]
        ),
    )
    assert values(behaviour.cohort_retention(spark, source)) == [
        (2023, 3, 0, 1, 4, 25),
        (2023, 3, 12, 1, 4, 25),
    ]


def test_churn_streaks_with_and_without_gaps(spark, extract):
    active_months = {1: (1, 3, 7), 2: (1, 2, 3), 3: (10, 11, 12)}
    payments = [
        {"customer_sk": key, "date_sk": 20240005 + 100 * month}
        for key in active_months
        for month in active_months[key]
    ]
    source = extract(
        dim_customer=[{}] * 3,
        fact_transactions=[
            *payments,
            *payments,
            {"customer_sk": 2, "date_sk": 20240405},
        ],
    )
    latest_streaks = values(
        behaviour.churn_risk(spark, source), "customer_sk", "streak_month"
    )
    assert latest_streaks == [(1, "2024-07-01"), (2, "2024-03-01"), (3, "2024-12-01")]
    assert values(behaviour.churn_risk_corrected(spark, source)) == [
        (2, "2024-03-01", "Ana Test", 1)
    ]


def test_reactivation_requires_ninety_inactive_days_and_uses_first_channel(
    spark, extract
):
    date_keys = [20240101, 20240330, 20240628, 20240628]
    transactions = rows_from_columns(
        date_sk=date_keys, txn_id=["a", "b", "d", "c"], channel_sk=[1, 1, 1, 2]
    )
    result_df = behaviour.reactivated_customers(
        spark, extract(fact_transactions=transactions)
    )
    assert values(result_df) == [(1, "2024-06-28", "2024-03-30", 90, "Desk")]


def test_low_activity_borrowers(spark, extract):
    source = extract(
        fact_loans=rows_from_columns(
            loan_id=["none", "one", "two"], customer_sk=[1, 2, 3]
        ),
        fact_transactions=rows_from_columns(
            customer_sk=[1, 2, 3, 3], date_sk=[20241031, 20241101, 20241101, 20241231]
        ),
    )
    assert values(behaviour.low_activity_borrowers(spark, source), "loan_id") == ["one"]
    assert values(
        behaviour.low_activity_borrowers_corrected(spark, source), "loan_id"
    ) == ["none", "one"]


def test_constraint_check_counts_each_violation_type(spark, extract):
    rows = [
        *rows_from_columns(txn_sk=[7, 7]),
        *rows_from_columns(customer_sk=[9, 9]),
        {"amount": None},
        {"channel_sk": None},
    ]
    source = extract(
        fact_transactions=rows, dim_customer=rows_from_columns(gender=["🌿", "F "])
    )
    assert values(
        audits.warehouse_constraint_check(spark, source).filter("violations > 0")
    ) == [
        ("dim_customer", "gender", "max_length", 1),
        ("fact_transactions", "amount", "not_null", 1),
        ("fact_transactions", "channel_sk", "not_null", 1),
        ("fact_transactions", "customer_sk", "foreign_key", 2),
        ("fact_transactions", "txn_sk", "primary_key", 1),
    ]


def test_reports_run_on_plain_dataframes(spark):
    warehouse = Warehouse.of_frames(
        {
            "fact_loans": frame(
                spark,
                tables.LOANS,
                rows_from_columns(dpd=[5, 0], balance=["1234.5", 0]),
            )
        }
    )
    formatted_df = format_report(
        "portfolio_by_dpd", risk.portfolio_by_dpd(spark, warehouse), localized=True
    )
    assert [(row.dpd, row.balance) for row in formatted_df.collect()] == [
        (0, "0"),
        (5, "1.235"),
    ]


def test_localized_percentages_sort_as_text(spark, extract):
    source = extract(
        dim_customer=rows_from_columns(segment=["a", "b"]),
        fact_transactions=[{}] * 157
        + [{"channel_sk": 2}] * 24
        + [{"customer_sk": 2}] * 19,
    )
    formatted_rows = behaviour.channel_usage_localized(spark, source).collect()
    assert [row.usage_pct for row in formatted_rows] == ["9,50", "78,50", "12,00"]
