"""Shared streaming logic: reading a feed's input folder, committing micro-batches and resuming from checkpoints."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, isnotnull
from pyspark.sql.streaming import StreamingQuery

from lendlake.runtime import session_settings, get_shuffle_partitions, create_small_df
from lendlake.sources.files import Folder
from lendlake.sources.layout import PARTITION_COLUMN, Layout
from lendlake.sources.releases import Draft, Release
from lendlake.sources.upserts import find_partitions_with_keys, upsert
from lendlake.streaming.partitioning import Partitioning, resolve_partitioning
from lendlake.tables import Table

# Array column with a change's target partition and every partition that may currently contain its row.
PARTS = "parts"

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_changes(
    draft: Draft, name: str, key_columns: Sequence[str], changes_df: DataFrame
) -> None:
    """Replace each key's stored rows with its rows in ``changes_df``. A row with a null ``part`` is a delete.

    A partition is rewritten only if it gains or loses a row, not merely because it once contained a changed key.
    """
    by_candidate_partition = changes_df.select(
        PARTITION_COLUMN, explode(PARTS).alias("named")
    ).groupBy("named")
    is_target_by_partition = dict(
        by_candidate_partition.agg(
            bool_or(col("named").eqNullSafe(col(PARTITION_COLUMN)))
        ).collect()
    )
    keys_df = changes_df.select(*key_columns)
    target_partitions = [
        partition
        for partition, is_target in is_target_by_partition.items()
        if is_target
    ]
    stale_partitions = find_partitions_with_keys(
        draft, name, list(is_target_by_partition.keys() - target_partitions), keys_df
    )
    upsert(
        draft,
        name,
        Layout(PARTITION_COLUMN),
        target_partitions + stale_partitions,
        keys_df,
        changes_df.filter(isnotnull(PARTITION_COLUMN)).drop(PARTS),
    )


class LiveView(ABC):
    """A materialized view updated incrementally from a feed. Each view needs its own ``location`` on shared storage.

    :param state_partitions: the number of state store partitions, by default the session's shuffle partitions. Spark
        fixes this value on the first run.
    :param partitioning: the partition granularity of the stored view. Later runs may omit it, but cannot change it.
    """

    name: ClassVar[str]
    feed: ClassVar[Table]
    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        state_partitions: int | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.location = location
        self._state_partitions = state_partitions or get_shuffle_partitions(spark)
        self._wanted_partitioning = partitioning

    @cached_property
    def _partitioning(self) -> Partitioning:
        return resolve_partitioning(
            Folder(self.spark, self.location), self._wanted_partitioning
        )

    @abstractmethod
    def _changes(self, feed: DataFrame) -> DataFrame:
        """Build the stateful query, which runs in update output mode."""

    def _store(self, draft: Draft, changes_df: DataFrame) -> None:
        upsert_changes(draft, self.name, self.key, changes_df)

    def _completed(self, stored_df: DataFrame) -> DataFrame:
        """Add any view columns that are derived from the stored rows at read time."""
        return stored_df

    def read(self) -> DataFrame:
        """Read the view as of the last committed micro-batch."""
        release = Release(self.spark, self.location)
        empty_df = create_small_df(self.spark, [], self.schema)
        if self.name not in release.tables:
            return empty_df
        return self._completed(release.read(self.name)).select(empty_df.columns)

    def _publish(self, draft: Draft, changes_df: DataFrame) -> None:
        """Commit a micro-batch atomically. If interrupted, Spark replays it from prior state with the same result."""
        try:
            if changes_df.persist().count():
                self._store(draft, changes_df)
                draft.publish()
        finally:
            changes_df.unpersist()

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on any stream with the feed's columns, resuming from the last checkpoint.

        :param trigger_interval: e.g. ``"1 minute"``. If omitted, the query processes all available data and stops.
        """
        draft = Draft(self.spark, self.location)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with session_settings(
            self.spark,
            _STATE_STORE_CONF
            | {"spark.sql.shuffle.partitions": str(self._state_partitions)},
        ):
            return (
                self._changes(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(lambda changes_df, _: self._publish(draft, changes_df))
                .option("checkpointLocation", f"{self.location}/_checkpoint")
                .trigger(**trigger)
                .start()
            )

    def follow_inbox(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        max_files: int = 10_000,
    ) -> StreamingQuery:
        """Start the query on a folder of incoming Parquet files, reading up to ``max_files`` per micro-batch."""
        # By default Spark ignores files modified over a week before the newest one, which could skip restored files.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files, maxFileAge="36500d"
        )
        return self.follow(
            reader.schema(self.feed.schema).parquet(
                input_path, recursiveFileLookup=True
            ),
            trigger_interval,
        )
