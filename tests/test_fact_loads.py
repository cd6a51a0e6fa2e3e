import pytest
from lendlake.loads.calendar import calendar_extend
from lendlake.loads.customers import customer_dimension_merge
from lendlake.loads.load import loading
from lendlake.loads.loans import (
    loan_contract_intake,
    loan_fact_load,
    loan_snapshot_build,
)
from lendlake.loads.merchants import merchant_dimension_build
from lendlake.loads.payments import (
    payment_feed_validation,
    replay_quarantine,
    transaction_fact_load,
    transaction_status_merge,
)
from lendlake.loads.upkeep import (
    fact_version_repair,
    refresh_customer_attributes,
    transaction_repeat_cleanup,
)
from lendlake.plans.feeds import warehouse_build_from_feeds
from lendlake.sources.releases import Release
from lendlake.tables import CUSTOMERS, LOANS, TRANSACTIONS
from tests.builders import rows_from_columns, values


def list_month_folders(spark, location: str, month: int) -> list[str]:
    folders = Release(spark, location).stored(TRANSACTIONS.path).folders
    return [folder for folder in folders if f"/date_sk={month}" in folder]


def test_partitions_of_short_circuits_each_task_for_unpartitioned_table(spark, extract):
    df = spark.range(400_000, numPartitions=4).filter(
        "assert_true(id % 100000 < 5000, 'read too far') is null"
    )
    with loading(spark, None, dry_run_from=extract()) as load:
        assert load.partitions_of(TRANSACTIONS, df.selectExpr("id as date_sk")) == [0]


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_partitions_of_handles_null_duplicate_and_empty_dates(
    spark, extract, is_partitioned
):
    dates_df = spark.sql("select explode(array(null, 20240101L, 20240101L)) as date_sk")
    with loading(spark, None, dry_run_from=extract(fact_transactions=[{}])) as load:
        if is_partitioned:
            load.replace(TRANSACTIONS, load.transactions)
        actual = [
            load.partitions_of(TRANSACTIONS, dates_df.filter(predicate))
            for predicate in ("true", "date_sk is null", "false")
        ]
    assert actual == ([[20240101], [], []] if is_partitioned else [[0], [0], []])


def test_snapshot_build_overwrites_table(spark, extract, location, read):
    source = extract(
        loan_contracts=[{}, {"term_days": 0}],
        arrears_feed=rows_from_columns(contract_no=[1, 2, 3]),
    )
    for _ in range(2):
        loan_snapshot_build(spark, source, location)
    assert values(read("staging/loan_snapshots"), "step_no") == [0, 1, 2, 3]
    assert values(read("quarantine/loan_terms"), "contract_no", "reason") == [
        (2, "bad_term")
    ]
    assert values(read("quarantine/arrears_movements"), "contract_no") == [3]
