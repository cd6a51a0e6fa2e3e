import shutil
from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake import open_warehouse, runtime, tables
from lendlake.errors import ConcurrentPublishError, InputError
from lendlake.loads.load import LoadContext
from lendlake.operators.constraints import conform_to_schema
from lendlake.reports.audits import warehouse_constraint_check
from lendlake.scratch import ScratchSpace
from lendlake.sources.csv_files import read_csv, write_csv
from lendlake.sources.releases import Draft, Release
from tests.builders import frame, values


def test_changes_are_visible_only_after_publish(spark, location):
    draft = Draft(spark, location)
    draft.replace("a", spark.range(2))
    draft.publish()
    draft.append("a", spark.range(2, 3))
    draft.replace("b", spark.range(1))
    previous_release = Release(spark, location)
    assert list(previous_release.tables) == ["a"]
    draft.publish()
    assert values(Release(spark, location).read("a"), "id") == [0, 1, 2]
    assert (
        values(previous_release.read("a"), "id")
        == values(Release(spark, location, 1).read("a"), "id")
        == [0, 1]
    )


def test_concurrent_publish_is_rejected(spark, location, read):
    first_draft = Draft(spark, location)
    second_draft = Draft(spark, location)
    first_draft.publish({"a": first_draft.write("a", spark.range(1))})
    with pytest.raises(ConcurrentPublishError):
        second_draft.publish({"a": second_draft.write("a", spark.range(5))})
    assert read("a").count() == 1


def test_append_widens_schema(spark, location):
    context = LoadContext(Draft(spark, location))
    narrow_df = spark.sql("select cast(1.5 as decimal(10,4)) as x")
    for df in (
        narrow_df,
        spark.sql("select cast(1e10 as decimal(19,4)) as x, true as flag"),
        narrow_df,
    ):
        context.audit("a", df)
    assert values(context.draft.read("audit/a")) == [
        (1.5, None),
        (1.5, None),
        (1e10, True),
    ]


def test_restart_keeps_completed_steps_and_discards_partial_writes(
    spark, location, read
):
    def fail_midway(draft):
        draft.append("a", spark.range(100))
        raise OSError("disk full")

    first_attempt = Draft(spark, location, run_id="night")
    first_attempt.step("one", lambda draft: draft.append("a", spark.range(1)))
    with pytest.raises(OSError):
        first_attempt.step("two", fail_midway)
    first_attempt.step("three", lambda draft: None)

    assert not Draft(spark, location, run_id="other").tables
    second_attempt = Draft(spark, location, run_id="night")
    second_attempt.step("one", fail_midway)
    second_attempt.step("two", lambda draft: draft.append("a", spark.range(1, 2)))
    second_attempt.publish()
    assert values(read("a"), "id") == [0, 1]


def test_copied_location_is_self_contained(spark, location, tmp_path):
    draft = Draft(spark, location)
    draft.publish({"a": draft.write("a", spark.range(3))})
    copied_release = Release(spark, shutil.copytree(location, str(tmp_path / "a copy")))
    assert copied_release.read("a").count() == 3 and all(
        "a copy" in folder for folder in copied_release.stored("a").folders
    )


def test_errors_name_missing_tables_and_columns(spark, extract, tmp_path):
    with pytest.raises(InputError, match="no table fact_loans"):
        open_warehouse(spark, str(tmp_path)).table(tables.LOANS)
    source = extract()
    merchants_path = Path(source) / "dim_merchant.parquet"
    pq.write_table(pq.read_table(merchants_path).drop_columns("mdr"), merchants_path)
    with pytest.raises(InputError, match="dim_merchant lacks the columns mdr"):
        warehouse_constraint_check(spark, source)


def test_conform_to_schema_fills_defaults_and_computed_columns(spark):
    conformed_df = conform_to_schema(
        spark.sql("select '7' as txn_sk, 0.02 as operating_cost, 1 as stray"),
        tables.TRANSACTIONS,
    )
    assert conformed_df.dtypes == [
        (field.name, field.type) for field in tables.TRANSACTIONS.fields
    ]
    assert values(conformed_df, "txn_sk", "amount", "commission", "margin") == [
        (7, None, 0, -0.02)
    ]


_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    ",",
    "\\",
    "\\N",
    "null",
    "#x",
    "a\nb",
    "a\r\nb",
    "\r",
    "\t",
    "﻿",
    "🌿",
]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text(' ",\\\r\n#a\0é', max_size=6) | st.text(), min_size=30))
def test_csv_round_trip_preserves_strings(spark, texts):
    rows = [(i, text, text) for i, text in enumerate(_EDGE_CASE_STRINGS + texts)]
    schema = "number int, middle string, last string"
    folder = runtime.new_scratch_path(spark, "csv")
    write_csv(runtime.create_small_df(spark, rows, schema), folder)
    assert values(read_csv(spark, folder, schema)) == rows


def test_csv_round_trip_preserves_dates_and_microseconds(spark, tmp_path):
    rows = [
        {
            "effective_on": "0001-01-01",
            "registered_on": None,
            "received_at": "2024-09-08 00:30:00.123456",
        }
    ]
    feed_df = frame(spark, tables.CUSTOMER_FEED, rows)
    folder = str(tmp_path / "files")
    write_csv(feed_df, folder)
    assert values(read_csv(spark, folder, tables.CUSTOMER_FEED.schema)) == values(
        feed_df
    )


def test_overlapping_session_settings_restore_original_config(spark):
    first_context, second_context = (
        runtime.session_settings(spark, {"spark.lendlake.madeUp": "on"})
        for _ in range(2)
    )
    with ExitStack() as outer_stack:
        with first_context:
            outer_stack.enter_context(second_context)
        assert spark.conf.get("spark.lendlake.madeUp") == "on"
    assert spark.conf.get("spark.lendlake.madeUp", None) is None


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_space_deletes_tables_on_exit_and_keeps_result(spark):
    with ScratchSpace(spark, "test") as scratch:
        scratch_df = scratch.table(spark.range(5))
        folder = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
        result_df = scratch.result(scratch_df)
        assert folder.exists()
    assert not folder.parent.exists() and result_df.count() == 5
