import os
import random
from collections import Counter
from datetime import date, timedelta
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from lendlake.errors import ConfigurationError
from lendlake.operators import arrears
from lendlake.runtime import create_small_df
from lendlake.sources.releases import Draft, Release
from lendlake.streaming import LIVE_VIEWS, views
from lendlake.streaming.partitioning import Partitioning
from lendlake.streaming.state import deduplicate_within_tasks
from tests.builders import build_arrow_table, rows_from_columns, values
from tests.hostile import generate_adversarial_rows


@pytest.fixture
def after(tmp_path_factory):
    """Return a helper that restarts a view's stream, processes rows as one micro-batch and returns the view's contents."""
    inboxes, file_counter = {}, count()

    def run_batch(view, rows: list[dict] | pa.Table, *columns: str) -> list:
        inbox = inboxes.setdefault(view.location, tmp_path_factory.mktemp("inbox"))
        table = (
            rows if isinstance(rows, pa.Table) else build_arrow_table(view.feed, rows)
        )
        pq.write_table(table, inbox / f"{next(file_counter)}.parquet")
        view.follow_inbox(str(inbox)).awaitTermination()
        return values(view.read(), *columns)

    return run_batch


def folders(view, table_name=None) -> set[str]:
    return set(
        Release(view.spark, view.location).stored(table_name or view.name).folders
    )


def compute_expected_state(deltas_by_step: dict[int, int]) -> tuple:
    dpd = peak_dpd = 0
    for step in sorted(deltas_by_step):
        dpd = max(0, dpd + deltas_by_step[step])
        peak_dpd = max(peak_dpd, dpd)
        if dpd > 120:
            break
    return step, dpd, peak_dpd, dpd > 120


def test_stale_message_does_not_overwrite_latest_state(spark, location, after):
    view = views.PaymentStates(spark, location)
    assert view.read().isEmpty()
    assert after(view, [{"message_id": 5}], "message_id", "amount") == [(5, 100)]
    assert after(view, [{"message_id": 9, "amount": None}], "message_id", "amount") == [
        (9, None)
    ]
    assert after(view, [{"message_id": 7}], "message_id", "amount") == [(9, None)]


def test_batch_rewrites_only_affected_partitions_and_read_is_plain_scan(
    spark, location, after, capsys
):
    view = views.PaymentStates(spark, location, state_partitions=3)
    after(
        view, rows_from_columns(occurred_at=["2024-01-01", "2024-02-01", "2024-03-01"])
    )
    folders_before = folders(view)
    view = views.PaymentStates(spark, location, state_partitions=5)
    assert after(view, [{"message_id": 4, "occurred_at": None}], "message_id") == [
        2,
        3,
        4,
    ]
    assert sorted(
        folder.rpartition("=")[2] for folder in folders_before ^ folders(view)
    ) == ["0", "202401"]
    view.read().explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Exchange", "Window", "Aggregate", "Join")
    )


def test_hourly_view_rewrites_only_affected_hours_and_keeps_partitioning(
    spark, location, after
):
    view = views.PaymentStates(spark, location, partitioning=Partitioning("hour"))
    after(
        view,
        rows_from_columns(
            occurred_at=[
                "2024-09-08 00:30:00",
                "2024-09-08 01:30:00",
                "9999-12-31 23:00:00",
            ]
        ),
    )
    folders_before, view = folders(view), views.PaymentStates(spark, location)
    assert after(
        view, [{"message_id": 4, "occurred_at": "2024-09-08 02:00:00"}], "message_id"
    ) == [2, 3, 4]
    assert sorted(
        folder.rpartition("=")[2] for folder in folders_before ^ folders(view)
    ) == ["2024090800", "2024090802"]
    with pytest.raises(ConfigurationError, match="start a new one"):
        after(
            views.PaymentStates(spark, location, partitioning=Partitioning("day")), [{}]
        )


@pytest.mark.parametrize("settings", [{"period": "week"}, {"hashes": 0}])
def test_invalid_partitioning_is_rejected(settings):
    with pytest.raises(ConfigurationError):
        Partitioning(**settings)


def test_loan_update_does_not_rewrite_previously_vacated_partition(
    spark, location, after
):
    view = views.LoanArrears(spark, location)
    after(
        view,
        rows_from_columns(
            contract_no=[1, 2, 1],
            step_no=[0, 0, 1],
            received_at=["2024-01-05", "2024-01-05", "2024-02-05"],
        ),
    )
    (january_folder,) = (
        folder for folder in folders(view) if folder.endswith("=202401")
    )
    march_movement = {"movement_id": 4, "step_no": 2, "received_at": "2024-03-05"}
    assert after(view, [march_movement], "contract_no", "last_step") == [(1, 2), (2, 0)]
    assert [
        folder.rpartition("=")[2] for folder in folders(view) - {january_folder}
    ] == ["202403"]


def test_batch_reads_summaries_only_for_affected_loans(
    spark, location, after, monkeypatch
):
    view = views.LoanArrears(spark, location, partitioning=Partitioning(hashes=1000))
    after(
        view,
        rows_from_columns(
            contract_no=[1, 2, 3], step_no=[40, 40, 40], dpd_delta=[10, 20, 30]
        ),
    )
    loans_read = []
    original_narrowed_to = views.narrowed_to

    def spy_narrowed_to(summaries_df, *args):
        loans_read.append(values(summaries_df, "contract_no"))
        return original_narrowed_to(summaries_df, *args)

    monkeypatch.setattr(views, "narrowed_to", spy_narrowed_to)
    after(view, [{"movement_id": 4, "contract_no": 4, "step_no": 1, "dpd_delta": 1}])
    assert loans_read == []
    out_of_order_movement = {
        "movement_id": 5,
        "contract_no": 2,
        "step_no": 1,
        "dpd_delta": 5,
    }
    assert after(view, [out_of_order_movement], "contract_no", "dpd") == [
        (1, 10),
        (2, 25),
        (3, 30),
        (4, 1),
    ]
    assert loans_read == [[2]]


def test_redelivered_message_is_deduplicated_across_batches(spark, location, after):
    view = views.ChannelHours(spark, location)
    rows = rows_from_columns(
        occurred_at=["2024-09-08 00:30:00"] * 2,
        channel_id=[None] * 2,
        status=["success", "failed"],
    )
    assert after(view, rows[:1]) == [("2024-09-08 00:00:00", None, 1, 0, 100, None)]
    assert after(view, rows) == [("2024-09-08 00:00:00", None, 2, 1, 100, None)]


def test_late_change_splits_and_merges_scd2_versions(spark, location, after):
    view = views.CustomerHistory(spark, location)
    late_change = {"effective_on": "2024-02-01"}
    initial_changes = rows_from_columns(
        effective_on=["2023-01-01", "2024-01-01", "2024-03-01"],
        credit_score=[None, 700, 700],
    )
    assert after(view, initial_changes, "valid_to") == [None, "2023-12-31"]
    (unaffected_folder,) = (
        folder for folder in folders(view) if folder.endswith("=202301")
    )
    split_end_dates = after(
        view, [late_change | {"change_id": 4, "segment": "new"}], "valid_to"
    )
    assert split_end_dates == [None, "2023-12-31", "2024-01-31", "2024-02-29"]
    assert after(view, [late_change | {"change_id": 5}], "valid_to") == [
        None,
        "2023-12-31",
    ]
    assert unaffected_folder in folders(view)


def test_change_is_passed_to_pandas_as_key_and_single_payload_column(
    spark, location, after, monkeypatch
):
    column_counts = []
    original_apply = GroupedData.applyInPandasWithState

    def spy_apply(grouped_data, *args):
        column_counts.append(len(grouped_data._df.columns))
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", spy_apply)
    assert after(views.CustomerHistory(spark, location), [{}], "is_current") == [
        True
    ] and column_counts == [2]


def test_edge_case_and_duplicate_changes_preserve_values(spark, location, after):
    # The segment is a synthetic value made of characters that require JSON escaping.
    view = views.CustomerHistory(spark, location)
    segment = 'a"\\\n\x00ñ😀'
    large_id = 2**62
    changes = rows_from_columns(
        change_id=[large_id + 1, 1, 2, 3, 4],
        customer_id=["", "C1", "C1", "C1", "C1"],
        effective_on=["2024-01-01", "1960-01-01", None, "2024-01-01", "2024-02-01"],
        segment=[segment, "", "new", None, ""],
        credit_score=[None, 1000, 700, 700, 950],
    )
    expected_versions = [
        ("", "2024-01-01", None, True, segment, None),
        ("C1", "1960-01-01", None, True, "", 950),
    ]
    assert after(view, changes * 2) == expected_versions
    folders_before = folders(view)
    stale_change = changes[0] | {"change_id": large_id, "segment": "new"}
    assert (
        after(view, [stale_change, *changes[1:]]) == expected_versions
        and after(view, []) == expected_versions
    )
    assert folders(view) == folders_before


def test_updating_all_customers_does_not_read_or_rewrite_earlier_partitions(
    spark, location, after, monkeypatch
):
    view = views.CustomerHistory(spark, location)
    customer_ids = [f"C{i}" for i in range(120)]
    after(
        view,
        rows_from_columns(
            customer_id=customer_ids,
            effective_on=[f"2023-{1 + i % 12:02}-05" for i in range(120)],
        ),
    )
    folders_before = folders(view)
    partitions_read = []
    original_scan = Draft.scan

    def spy_scan(draft, table, partitions):
        partitions_read.extend(partitions)
        return original_scan(draft, table, partitions)

    monkeypatch.setattr(Draft, "scan", spy_scan)
    change = {"effective_on": "2024-06-01", "segment": "dormant"}
    changes = [
        change | {"change_id": 200 + i, "customer_id": customer_id}
        for i, customer_id in enumerate(customer_ids)
    ]
    assert Counter(after(view, changes, "valid_to", "is_current")) == {
        ("2024-05-31", False): 120,
        (None, True): 120,
    }
    assert partitions_read == [202406] and [
        folder[-6:] for folder in folders_before ^ folders(view)
    ] == ["202406"]


def test_late_payments_update_then_retract_reactivation(spark, location, after):
    view = views.Reactivations(spark, location)
    assert after(
        view,
        rows_from_columns(occurred_at=["2024-01-01", "2024-05-01"]),
        "days_inactive",
    ) == [121]
    assert after(view, [{"occurred_at": "2024-02-01"}], "days_inactive") == [90]
    assert after(view, [{"occurred_at": "2024-02-02"}]) == []
    assert after(view, [{"customer_id": "C2"}]) == []


def test_reactivations_use_native_state_store_without_pandas_udf(
    spark, tmp_path, location, capsys
):
    view = views.Reactivations(spark, location)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(build_arrow_table(view.feed, [{}]), inbox / "0.parquet")
    query = view.follow_inbox(str(inbox))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "InPandas" not in plan


def test_duplicate_and_invalid_payments_do_not_rewrite_reactivations(
    spark, location, after
):
    view = views.Reactivations(spark, location)
    days = ["2023-01-01", "2023-04-01", "2023-06-29", "2023-12-01"]
    reactivations = [
        ("C1", "2023-04-01", "2023-01-01", 90),
        ("C1", "2023-12-01", "2023-06-29", 155),
    ]
    assert (
        after(view, rows_from_columns(customer_id=["C1"] * 8, occurred_at=days * 2))
        == reactivations
    )
    folders_before = folders(view)
    no_op_payments = [
        *rows_from_columns(customer_id=[None] * 4, occurred_at=days),
        *rows_from_columns(customer_id=["C1"] * 5, occurred_at=[*days, None]),
        {"customer_id": "C1", "occurred_at": "2023-02-01", "status": None},
        {"customer_id": "C1", "occurred_at": "2023-12-02"},
        {"customer_id": "", "occurred_at": "2023-02-01"},
    ]
    assert (
        after(view, no_op_payments) == reactivations
        and after(view, []) == reactivations
        and folders(view) == folders_before
    )
    duplicate_and_late_payments = rows_from_columns(
        customer_id=["C1"] * 2, occurred_at=["2023-04-01", "2023-03-01"]
    )
    assert (
        after(view, duplicate_and_late_payments) == reactivations[1:]
        and folders(view) < folders_before
    )


def test_reactivations_handle_out_of_order_events_and_clock_rollback(
    spark, location, after, monkeypatch
):
    view = views.Reactivations(spark, location)
    rng = random.Random(3)
    active_days = set()
    for second in (10, 30, 20, 40):
        monkeypatch.setattr(
            F, "current_timestamp", lambda second=second: timestamp_seconds(lit(second))
        )
        batch = [
            (
                f"C{rng.randrange(150)}",
                date(2023, 1, 1) + timedelta(15 * rng.randrange(50)),
            )
            for _ in range(300)
        ]
        active_days.update(batch)
        day_pairs = (
            (customer_id, day, prev_day)
            for (prev_customer_id, prev_day), (customer_id, day) in pairwise(
                sorted(active_days)
            )
            if customer_id == prev_customer_id
        )
        gaps = [
            (customer_id, str(day), str(prev_day), (day - prev_day).days)
            for customer_id, day, prev_day in day_pairs
        ]
        payments = [
            {"customer_id": customer_id, "occurred_at": str(day)}
            for customer_id, day in batch
        ]
        assert after(view, payments) == [row for row in gaps if row[-1] >= 90]


def test_hot_key_is_deduplicated_to_one_row_per_day_per_task(spark):
    events_df = spark.range(90_000, numPartitions=3).selectExpr(
        "'hot' as key", "id % 10 as day", "id"
    )
    deduplicated_ids = values(
        deduplicate_within_tasks(events_df, ["key", "day"], "id"), "id"
    )
    assert deduplicated_ids == [
        end - offset for end in (30_000, 60_000, 90_000) for offset in range(10, 0, -1)
    ]


def test_correction_reverses_write_off(spark, location, after):
    view = views.LoanArrears(spark, location)
    assert after(
        view, rows_from_columns(step_no=[0, 2, 5], dpd_delta=[100, 21, -90])
    ) == [(1, 2, 121, 121, True)]
    assert after(view, [{"movement_id": 4, "step_no": 2, "dpd_delta": None}]) == [
        (1, 5, 10, 100, False)
    ]
    earliest_movement = {
        "movement_id": 5,
        "step_no": -(2**31),
        "dpd_delta": 21,
        "received_at": "2024-05-01",
    }
    assert after(view, [earliest_movement]) == [(1, 0, 121, 121, True)]


def test_segment_compaction_matches_sequential_fold_for_any_block_size(spark):
    rng = random.Random(2)
    loan_specs = [
        (rng.choice([3, 20, 70, 200]), rng.randint(1, 90)) for _ in range(600)
    ]
    loans = [
        {
            rng.randint(-60, 60): rng.randint(-max_delta, max_delta)
            for _ in range(num_steps)
        }
        for max_delta, num_steps in loan_specs
    ]
    rows = [
        (contract_no, step, delta, 0)
        for contract_no, deltas_by_step in enumerate(loans)
        for step, delta in deltas_by_step.items()
    ]
    segments_df = create_small_df(
        spark, rows, "contract_no long, step_no int, drift long, floor long"
    )
    for block_bits in (2, 4, 30):
        segments_df = arrears.compact_segments(segments_df, block_bits)
        assert values(arrears.standing(segments_df)) == [
            (contract_no, *compute_expected_state(deltas_by_step))
            for contract_no, deltas_by_step in enumerate(loans)
        ]
    assert segments_df.count() < len(rows) / 2


def test_skewed_loan_with_million_steps_is_distributed_across_tasks(
    spark, location, after, monkeypatch
):
    final_merge_counts = []
    original_standing = arrears.standing
    monkeypatch.setattr(
        arrears,
        "standing",
        lambda df: final_merge_counts.append(df.count()) or original_standing(df),
    )
    view = views.LoanArrears(spark, location)
    step_numbers = np.arange(1_000_000)
    deltas = np.random.default_rng(0).integers(
        -12, 8, len(step_numbers), dtype=np.int32
    )
    movements = build_arrow_table(view.feed, [{}]).take(step_numbers * 0)
    for column_index, column in (
        (0, step_numbers),
        (2, step_numbers.astype(np.int32)),
        (3, deltas),
    ):
        movements = movements.set_column(
            column_index, movements.field(column_index), pa.array(column)
        )
    deltas_by_step = dict(enumerate(deltas.tolist()))
    assert (
        after(view, movements) == [(1, *compute_expected_state(deltas_by_step))]
        and compute_expected_state(deltas_by_step)[0] == 999_999
    )

    folders_before = folders(view, "further_blocks")
    correction = {"movement_id": 2_000_000, "step_no": 700_000, "dpd_delta": 121}
    assert after(view, [correction]) == [
        (1, *compute_expected_state(deltas_by_step | {700_000: 121}))
    ]
    assert (
        len(folders_before) > 4
        and len(folders_before - folders(view, "further_blocks")) == 1
        and max(final_merge_counts) < 300
    )
    state_df = spark.read.format("statestore").load(f"{location}/_checkpoint")
    assert (
        state_df.groupBy("partition_id").count().agg(F.max("count")).first()[0]
        < 0.3 * len(step_numbers) / 32
    )


def test_file_with_old_modification_time_is_processed(spark, tmp_path, location):
    view = views.LoanArrears(spark, location)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for contract_no, mtime in ((1, 1_700_000_000), (2, 1_600_000_000)):
        file_path = inbox / f"{contract_no}.parquet"
        pq.write_table(
            build_arrow_table(
                view.feed, [{"movement_id": contract_no, "contract_no": contract_no}]
            ),
            file_path,
        )
        os.utime(file_path, (mtime, mtime))
        view.follow_inbox(str(inbox)).awaitTermination()
    assert values(view.read(), "contract_no") == [1, 2]


@pytest.mark.parametrize("name", LIVE_VIEWS)
def test_stream_matches_single_batch_result_after_crash_recovery(
    spark, tmp_path, monkeypatch, after, name
):
    view_class = LIVE_VIEWS[name]
    inbox = tmp_path / "inbox"
    rows = generate_adversarial_rows()[view_class.feed.name]
    inbox.mkdir()
    for i in range(3):
        pq.write_table(
            build_arrow_table(view_class.feed, rows[i::3]), inbox / f"{i}.parquet"
        )

    # The second batch crashes twice: before publishing, then after publishing but before Spark commits the batch.
    crash_points = iter(["", "before", "after"])
    original_publish = Draft.publish

    def flaky_publish(draft):
        crash_point = next(crash_points, "")
        if crash_point != "before":
            original_publish(draft)
        if crash_point:
            raise OSError("made-up crash")

    monkeypatch.setattr(Draft, "publish", flaky_publish)
    view = view_class(spark, str(tmp_path / "streamed"))
    declared_dtypes = view.read().dtypes
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            view.follow_inbox(str(inbox), max_files=1).awaitTermination()
    view.follow_inbox(str(inbox), max_files=1).awaitTermination()
    single_batch_rows = after(view_class(spark, str(tmp_path / "at_once")), rows)
    assert (
        single_batch_rows
        and values(view.read()) == single_batch_rows
        and view.read().dtypes == declared_dtypes
    )
