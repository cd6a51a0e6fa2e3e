"""Property-based tests of SCD Type 2 customer history against a pure Python reference implementation."""

from datetime import date, timedelta
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.operators import history
from lendlake.operators.timeline import Timeline
from lendlake.runtime import create_small_df
from lendlake.tables import CUSTOMER_FEED, CUSTOMERS
from tests.builders import frame, values

fast_settings = settings(max_examples=6, deadline=None, derandomize=True, database=None)

START = date(2024, 1, 1)
CUSTOMER_IDS = ("A", "a", "B", "C")
EXPECTED_CLAMPED_SCORES = {950: 950, 1000: 950, None: None}
customer_ids = st.sampled_from(CUSTOMER_IDS)
days = st.dates(START, START + timedelta(300))
changes = st.fixed_dictionaries(
    {
        "customer_id": customer_ids,
        "effective_on": st.sampled_from(
            [*(START + timedelta(offset) for offset in range(12)), None]
        ),
        "segment": st.sampled_from(["new", "active", "active", None]),
        "credit_score": st.sampled_from(list(EXPECTED_CLAMPED_SCORES)),
    }
)
versions = st.fixed_dictionaries(
    {"customer_id": customer_ids, "valid_from": days, "valid_to": days | st.none()}
)


def build_expected_history(feed: list[dict]) -> list[tuple]:
    """Build the expected SCD Type 2 versions by applying the feed's changes sequentially."""
    daily_changes = {
        (row["customer_id"], row["effective_on"]): (
            row["segment"],
            EXPECTED_CLAMPED_SCORES[row["credit_score"]],
        )
        for row in feed
        if row["effective_on"] and row["segment"]
    }
    runs = groupby(sorted(daily_changes), key=lambda key: (key[0], daily_changes[key]))
    version_starts = [next(keys) for _, keys in runs]
    return [
        (
            customer,
            str(day),
            str(next_day - timedelta(1)) if next_customer == customer else None,
            *daily_changes[customer, day],
        )
        for (customer, day), (next_customer, next_day) in zip(
            version_starts, [*version_starts[1:], (None, None)]
        )
    ]


@fast_settings
@given(feed=st.lists(changes, min_size=40, max_size=60))
def test_build_versions_matches_reference_implementation(spark, feed):
    versions_df = history.build_versions(
        history.get_latest_daily_changes(frame(spark, CUSTOMER_FEED, feed))
    )
    assert values(
        versions_df, "customer_id", "valid_from", "valid_to", *history.TRACKED_COLUMNS
    ) == build_expected_history(feed)


def test_point_in_time_lookup_avoids_range_join(spark, capsys):
    daily_versions = [
        {"valid_from": START + timedelta(day), "valid_to": START + timedelta(day)}
        for day in range(1024)
    ]
    events_df = spark.range(-1, 1025).selectExpr(
        "id", "'C1' as customer_id", f"date'{START}' + int(id) as day"
    )
    timeline = Timeline(
        frame(spark, CUSTOMERS, daily_versions), (START, START + timedelta(1024))
    )
    resolved_df = timeline.resolve(events_df, "day", "version", spread_by="id")
    assert values(resolved_df, "id", "version") == [
        (-1, None),
        *((day, day + 1) for day in range(1024)),
        (1024, None),
    ]
    resolved_df.explain()
    (join_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "Join" in line
    )
    assert "_start" not in join_line
