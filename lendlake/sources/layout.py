"""Physical table layouts that enable partition pruning and Parquet data skipping.

Facts are partitioned directly by ``date_sk``, so any filter on it or join with a filtered calendar prunes partitions,
and a correction rewrites one day. The customer dimension is partitioned by a hash of ``customer_id``, which colocates
all versions of a customer. Within a file, rows are sorted by customer, and ID columns have Bloom filters.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod

from lendlake import tables
from lendlake.runtime import create_small_df
from lendlake.tables import Table

CUSTOMER_PARTITIONS = 16
# The column that holds the value of a partitioning expression.
PARTITION_COLUMN = "part"
# Lets a join skip the shuffle when both sides are already co-partitioned on a subset of the join keys.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_ROWS_PER_FILE = 4_000_000

# A row group of this size has about a million rows. At two bytes per row, the false positive rate is well under 1%.
# Parquet builds candidate Bloom filters, each half the size of the last, and keeps the smallest that fits the data.
_BLOOM_FILTER_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.bloom.filter.adaptive.enabled": "true",
}
_LEAST_FILTER_BYTES = 2**12
_MOST_FILTER_BYTES = 2**21
_BLOOM_FILTER_COLUMN_OPTIONS = {
    "parquet.bloom.filter.enabled": "true",
    "parquet.bloom.filter.candidates.number": "12",
}


def partition_column(partition_by: str) -> str:
    return partition_by if partition_by.isidentifier() else PARTITION_COLUMN


class Layout(NamedTuple):
    """A table's partitioning, sort order and Bloom filter settings.

    ``partition_by`` is an integer column or SQL expression. ``searched`` columns get Bloom filters. When files are
    known to be small, set ``file_rows`` to avoid building oversized filters for each one.
    """

    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    searched: tuple[str, ...] = ()
    file_rows: int = _ROWS_PER_FILE

    def distributed(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column, splitting large partitions and coalescing small ones for even files."""
        if self.partition_by is None:
            return df
        partition_col = partition_column(self.partition_by)
        return df.withColumn(partition_col, expr(self.partition_by)).hint(
            "rebalance", partition_col
        )

    def sorted(self, df: DataFrame) -> DataFrame:
        sort_cols = (
            (partition_column(self.partition_by), *self.sort_by)
            if self.partition_by
            else self.sort_by
        )
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    @property
    def write_options(self) -> dict[str, str]:
        column_options = {
            f"{option}#{name}": value
            for name in self.searched
            for option, value in _BLOOM_FILTER_COLUMN_OPTIONS.items()
        }
        max_bytes = min(
            max(2 << self.file_rows.bit_length(), _LEAST_FILTER_BYTES),
            _MOST_FILTER_BYTES,
        )
        return (
            _BLOOM_FILTER_OPTIONS
            | {"parquet.bloom.filter.max.bytes": str(max_bytes)}
            | column_options
            if column_options
            else {}
        )


def get_table_layout(spark: SparkSession, table: Table) -> Layout:
    """The layout that a table gets when it is written whole. ``spark.lendlake.customerPartitions`` sizes the hash."""
    num_partitions = int(
        spark.conf.get("spark.lendlake.customerPartitions", str(CUSTOMER_PARTITIONS))
    )
    layouts = {
        tables.TRANSACTIONS: Layout(
            "date_sk", ("customer_sk",), ("customer_sk", "txn_id")
        ),
        tables.LOANS: Layout("date_sk", ("customer_sk",), ("customer_sk", "loan_id")),
        tables.CUSTOMERS: Layout(
            f"pmod(xxhash64(customer_id), {num_partitions})",
            ("customer_id",),
            ("customer_sk",),
        ),
    }
    return layouts.get(table, Layout())


class DailyFilePlan:
    """Assigns fact rows to output files, splitting each day into as many files as its row count requires.

    :param keys_df: the ``key`` and ``date_sk`` of every row. It must contain only dates in the calendar, which bounds
        the data collected and broadcast here.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        rows_per_day = dict(keys_df.groupBy("date_sk").count().collect())
        files_per_day = [
            (day, math.ceil(row_count / _ROWS_PER_FILE))
            for day, row_count in rows_per_day.items()
        ]
        self.most_rows = max(rows_per_day.values(), default=0)
        self._key = key
        self._days = create_small_df(
            keys_df.sparkSession, files_per_day, "date_sk bigint, _piece bigint"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.join(broadcast(self._days), "date_sk").withColumn(
            "_piece", pmod(F.hash(self._key), "_piece")
        )
        return bucketed_df.repartition("date_sk", "_piece").hint("merge")

    def joined(
        self, facts_df: DataFrame, required_df: DataFrame, optional_df: DataFrame
    ) -> DataFrame:
        """Join fact rows on date and key, reusing the shuffle that distributes them to their output files.

        ``required_df`` is inner-joined and ``optional_df`` is left-joined. Write the result with
        ``COPARTITIONED_JOIN_CONF`` set, without repartitioning it.
        """
        join_keys = ["date_sk", "_piece", self._key]
        matched_df = self._placed(facts_df).join(self._placed(required_df), join_keys)
        return matched_df.join(self._placed(optional_df), join_keys, "left").drop(
            "_piece"
        )
