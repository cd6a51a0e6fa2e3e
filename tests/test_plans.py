import re

import pytest

from lendlake import tables
from lendlake.errors import ConfigurationError
from lendlake.loads import customers, loans
from lendlake.plans.creation import create_warehouse
from lendlake.plans.feeds import warehouse_build_from_feeds
from lendlake.plans.report_pack import describe_report_pack, run_report_pack
from lendlake.plans.retention import compact_tables, find_unreferenced_folders
from lendlake.reports.audits import warehouse_constraint_check
from lendlake.sources.releases import Draft
from lendlake.tables import CUSTOMERS, LOANS, TRANSACTIONS
from tests.builders import values


def raise_os_error(*_):
    raise OSError("made-up failure")


def test_new_warehouse_has_seed_data_and_declared_constraints(spark, location, read):
    create_warehouse(spark, location)
    row_counts = {
        table.name: spark.table(f"{table.namespace}.{table.name}").count()
        for table in tables.WAREHOUSE_TABLES
    }
    non_empty_counts = {
        name: row_count for name, row_count in row_counts.items() if row_count
    }
    assert non_empty_counts == {"dim_product": 8, "dim_channel": 6, "dim_loan_state": 7}
    assert read("dim/sector_rates").count() == 10
    table_properties = dict(spark.sql("SHOW TBLPROPERTIES fact.fact_loans").collect())
    assert table_properties["lendlake.primary_key"] == "snapshot_sk"
    assert (
        "disbursed_date_sk -> dim_calendar.date_sk"
        in table_properties["lendlake.foreign_keys"]
    )


def test_report_pack_does_not_overwrite_folder_with_unrelated_files(
    spark, extract, tmp_path
):
    notes_path = tmp_path / "portfolio_by_dpd" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(ConfigurationError, match="other files"):
        run_report_pack(spark, extract(), str(tmp_path), ["portfolio_by_dpd"])
    assert notes_path.read_text() == "keep me"


def test_unreferenced_folders_exclude_retained_releases_running_jobs_and_nested_stores(
    spark, location
):
    draft = Draft(spark, location)
    df = spark.range(2).selectExpr("id", "id as part")
    (orphaned_folder,) = draft.write("dim/a", df).folders
    draft.publish(
        {"dim/a": draft.write("dim/a", df), "fact/b": draft.write("fact/b", df, "part")}
    )
    (replaced_folder,), (rewritten_folder, _) = (
        draft.stored("dim/a").folders,
        draft.stored("fact/b").folders,
    )
    draft.replace("dim/a", df)
    draft.attach(
        "fact/b", draft.write("fact/b", df.filter("part = 0"), "part"), instead_of=[0]
    )
    draft.publish()
    draft.replace("dim/a", df)
    nested_draft = Draft(spark, f"{location}/live")
    nested_draft.publish({"c": nested_draft.write("c", df)})

    assert find_unreferenced_folders(spark, location, keep_releases=2) == [
        orphaned_folder
    ]
    assert sorted(
        find_unreferenced_folders(spark, location, keep_releases=1)
    ) == sorted([orphaned_folder, replaced_folder, rewritten_folder])
