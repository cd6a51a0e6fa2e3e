"""Check that the distributed operators match the built-in joins and window functions they replace."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lag,
    lead,
    ntile,
    rank,
    row_number,
    spark_partition_id,
    struct,
)
from lendlake.operators.joins import (
    BROADCAST_BYTES,
    HotKeys,
    exclude_keys,
    is_broadcastable,
    skew_aware_join,
    narrowed_to,
    filter_new_rows,
    semi_join,
)
from lendlake.operators.ordering import (
    assign_surrogate_keys,
    number_rows,
    rank_within_groups,
    with_lag_lead,
    with_ntiles,
)
from lendlake.operators.picking import first_per_key, last_per_key
from tests.builders import values


@pytest.fixture
def skewed(spark):
    """Return 600 skewed rows: a third share one hot key, a sixth have a null key, and ``value`` has many ties."""
    key_expr = (
        "case when id % 3 = 0 then 'hot' when id % 6 <> 1 then concat('k', id % 50) end"
    )
    return spark.range(600, numPartitions=5).selectExpr(
        "id", f"{key_expr} as key", "int(id * 7919 % 13) as value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_aware_join_matches_builtin_join(at_any_size, skewed, how):
    lookup_df = (
        skewed.filter("key is null or key < 'k3'")
        .groupBy("key")
        .agg(F.min("id").alias("found"))
    )
    expected = skewed.join(lookup_df, "key", how)
    assert values(
        skew_aware_join(skewed, lookup_df, "key", spread_by="id", how=how),
        *expected.columns,
    ) == values(expected)


def test_skew_aware_join_distributes_hot_and_null_keys_across_tasks(as_if_huge, skewed):
    joined_df = skew_aware_join(
        skewed, skewed.select("key").distinct(), "key", spread_by="id"
    )
    task_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(count_distinct("task"))
    )
    tasks_per_key = dict(task_counts_df.collect())
    assert tasks_per_key["hot"] > 1 and tasks_per_key[None] > 1


def test_hot_keys_are_detected_only_in_skewed_columns(as_if_huge, skewed):
    assert HotKeys(skewed, "key") and not HotKeys(skewed, "id")


def test_is_broadcastable(spark):
    assert is_broadcastable(spark.range(1000)) and not is_broadcastable(
        spark.range(10**9)
    )


def test_is_broadcastable_accounts_for_compression(spark, tmp_path):
    spark.range(3_000_000).selectExpr("abs(hash(id)) % 256 as code").write.parquet(
        str(tmp_path / "codes")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "codes").iterdir())
        < BROADCAST_BYTES
    )
    assert not is_broadcastable(spark.read.parquet(str(tmp_path / "codes")))


def test_small_batch_prefilters_large_table(spark):
    existing_df = spark.range(0, 4_000_000, 2)
    batch_df = spark.range(5)
    assert values(narrowed_to(existing_df, batch_df, "id"), "id") == [0, 2, 4]
    assert values(filter_new_rows(batch_df, existing_df, "id"), "id") == [1, 3]


def test_large_batch_prefilters_with_bloom_filter_before_shuffle(
    spark, as_if_huge, set_conf, capsys
):
    existing_df = spark.range(200_000)
    batch_df = spark.range(0, 400_000, 100).selectExpr("int(id) as id")
    set_conf("spark.lendlake.bloomWords", 1000)
    filtered_df = narrowed_to(existing_df, batch_df, "id")
    filtered_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("Range (0, 200000")[0]
    assert 2000 < filtered_df.count() < 5000
    assert values(semi_join(existing_df, batch_df, "id"), "id") == list(
        range(0, 200_000, 100)
    )


@pytest.mark.parametrize("bloom_words", [1, 1000])
def test_exclude_keys_matches_anti_join_even_with_saturated_bloom_filter(
    at_any_size, skewed, set_conf, bloom_words
):
    set_conf("spark.lendlake.bloomWords", bloom_words)
    excluded_df = skewed.filter("key is null or key < 'k4'")
    expected = skewed.join(excluded_df, "key", "left_anti")
    assert values(exclude_keys(skewed, excluded_df, "key")) == values(
        expected, *skewed.columns
    )


def test_deduplication_keeps_one_complete_row_per_key(skewed):
    duplicated_df = skewed.union(skewed)
    for dedup_fn, agg_fn in ((last_per_key, F.max), (first_per_key, F.min)):
        expected = (
            skewed.groupBy("key")
            .agg(agg_fn(struct("value", "id")).alias("row"))
            .select("key", "row.*")
        )
        assert values(
            dedup_fn(duplicated_df, ["key"], ["value", "id"]), "key", "value", "id"
        ) == values(expected)


def test_number_rows_matches_row_number(at_any_size, skewed):
    order_by = ["key", desc("value"), "id"]
    expected = skewed.withColumn("n", row_number().over(Window.orderBy(*order_by)) + 9)
    assert values(number_rows(skewed, order_by, "n", start=10)) == values(expected)


def test_surrogate_keys_are_contiguous_and_skip_unmatched_rows(skewed):
    keyed_df = assign_surrogate_keys(
        skewed, "n", start=101, where=(col("value") > 3) & (col("id") < 400)
    )
    matched_df = keyed_df.filter("value > 3 and id < 400")
    assert values(matched_df, "n") == list(range(101, 101 + matched_df.count()))
    assert keyed_df.filter("n is null").count() == 600 - matched_df.count()


def test_surrogate_keys_stay_contiguous_after_task_retries(skewed):
    def fail_first_attempts(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
            raise OSError("made-up loss of a task")

    keyed_df = assign_surrogate_keys(
        skewed.mapInArrow(fail_first_attempts, skewed.schema),
        "n",
        start=1,
        where=col("id") >= 0,
    )
    assert values(keyed_df, "n") == list(range(1, 601)) and values(
        keyed_df, "id"
    ) == list(range(600))


def test_number_rows_handles_empty_input(skewed):
    assert number_rows(skewed.filter("id < 0"), ["id"], "n").count() == 0


def test_rank_within_groups_matches_rank(as_if_huge, skewed):
    df = skewed.dropna().withColumn(
        "value", expr("(value - 6) * pow(1e-3, id % 4) * (1 + id % 5 / 1e5)")
    )
    expected = df.withColumn(
        "r", rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert values(rank_within_groups(df, "key", "value", "r")) == values(expected)


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 8, 598])
def test_with_ntiles_matches_ntile(as_if_huge, skewed, rows):
    df = skewed.filter(col("id") < rows)
    measures = {"up": col("value"), "down": -col("value") / 4}
    expected = df.withColumns(
        {
            name: ntile(3).over(Window.orderBy(sort_col, "id"))
            for name, sort_col in measures.items()
        }
    )
    assert values(with_ntiles(df, measures, "id", 3)) == values(expected)


def test_with_lag_lead_matches_lag_and_lead(at_any_size, skewed):
    window = Window.partitionBy("key").orderBy("value", "id")
    expected = skewed.withColumns(
        {"back": lag("id", 2).over(window), "on": lead("id").over(window)}
    )
    actual = with_lag_lead(
        skewed, "key", ["value", "id"], col("id"), {"back": -2, "on": 1}
    )
    assert values(actual) == values(expected)
