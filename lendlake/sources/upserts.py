"""Copy-on-write upserts into partitioned Parquet tables, rewriting only the affected partitions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from lendlake.operators.joins import broadcast_if_small
from lendlake.sources.layout import Layout, partition_column
from lendlake.sources.releases import Draft, StoredTable, schema_to_ddl


def _join_on_keys(stored_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keys_df = keys_df.toDF(*(f"_{column}" for column in keys_df.columns))
    join_condition = reduce(
        operator.and_,
        (
            stored_df[column[1:]].eqNullSafe(keys_df[column])
            for column in keys_df.columns
        ),
    )
    return stored_df.join(broadcast_if_small(keys_df), join_condition, how)


def find_partitions_with_keys(
    draft: Draft, name: str, partitions: Sequence[int], keys_df: DataFrame
) -> list[int]:
    """Return the subset of ``partitions`` containing any key in ``keys_df``. Only the key columns are read."""
    if not partitions or name not in draft.tables:
        return []
    table = draft.stored(name)
    partition_col = partition_column(table.partition_by)
    stored_df = draft.scan(
        table._replace(
            schema=f"{schema_to_ddl(keys_df.schema)}, {partition_col} bigint"
        ),
        partitions,
    )
    return [
        partition
        for (partition,) in _join_on_keys(stored_df, keys_df, "left_semi")
        .select(partition_col)
        .distinct()
        .collect()
    ]


def upsert(
    draft: Draft,
    name: str,
    layout: Layout,
    partitions: Sequence[int],
    keys_df: DataFrame,
    updates_df: DataFrame,
) -> None:
    """Idempotently replace all rows matching ``keys_df`` with ``updates_df``, creating the table if needed.

    :param partitions: the partitions that contain or will contain these keys. No others are read or written.
    """
    table = draft.tables.setdefault(
        name, StoredTable(schema_to_ddl(updates_df.schema), [], layout.partition_by)
    )
    if not partitions:
        return
    stored_df = draft.scan(table, partitions)
    merged_df = (
        _join_on_keys(stored_df, keys_df, "left_anti") if table.folders else stored_df
    ).unionByName(updates_df)
    written_table = draft.write(
        name, layout.sorted(layout.distributed(merged_df)), layout.partition_by
    )
    draft.attach(name, written_table, instead_of=partitions)
