"""A persistent index of line hashes, stored as levels of sorted runs like an LSM tree.

A run is a Parquet table bucketed and sorted by hash. Each batch is shuffled once into the same buckets and anti-joined
against every run with a sort-merge join, so the runs are never reshuffled or re-sorted. The remaining hashes are new
and are written as a level-0 run. When a level is full, its runs are compacted into one run on the next level. Both the
number of runs a batch reads and the number of times a hash is rewritten are logarithmic in the number of batches.

A second family of runs, the tallies, stores the cumulative document count of each duplicated line. These runs are
joined and compacted in the same way, so a batch never rereads the rows of an earlier batch.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from lendlake.runtime import map_concurrently, session_settings, get_shuffle_partitions
from lendlake.sources.catalog import sql_literal, table_location
from lendlake.sources.files import Folder
from lendlake.sources.releases import Draft, StoredTable


class _RunFamily(NamedTuple):
    """A set of runs that map each hash to an integer. If a hash appears in several runs, the maximum is used."""

    levels: str
    number: str

    def table(self, runs: list[str]) -> StoredTable:
        return StoredTable(f"line_hash binary, {self.number} bigint", runs)

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("line_hash").agg(F.max(self.number).alias(self.number))


_LINES = _RunFamily("runs/level-", "owner")
_TALLIES = _RunFamily("tallies/level-", "documents")
_REPEATS = "repeats/"
_HOLDERS = "holders/"
_BUCKETS = "_buckets"
# Force bucketed scans and make Spark use each run's existing sort order.
_BUCKETED_SCAN_CONF = {
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


class LineIndex:
    """Index of the distinct lines in all batches added at ``location``, by this job or an earlier one.

    :param fan_in: number of runs in a level that triggers compaction.
    :param buckets: number of hash buckets, defaulting to the shuffle partition count. Fixed when the index is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        folder = Folder(spark, location)
        if not folder.has(_BUCKETS):
            folder.create_text(_BUCKETS, str(buckets or get_shuffle_partitions(spark)))
        self._spark = spark
        self._draft = Draft(spark, location)
        self._fan_in = fan_in
        self._buckets = int(folder.read_text(_BUCKETS))

    def add(self, batch: str, lines: DataFrame) -> DataFrame:
        """Add ``lines`` (line_hash, doc_id and any other columns) to the index and return the duplicates.

        A line is owned by the largest doc_id containing it in the first batch where it appears, and is a duplicate in
        any other document. The operation is atomic and idempotent: reusing a batch name returns the same rows.
        """
        if _REPEATS + batch not in self._draft.tables:
            draft = Draft(self._spark, self._draft.location)
            with session_settings(self._spark, _BUCKETED_SCAN_CONF):
                map_concurrently(
                    self._spark,
                    lambda family: self._compact(draft, family),
                    (_LINES, _TALLIES),
                )
                owners = self._scan(
                    self._add_run(draft, _LINES, 0, self._unseen(draft, lines))
                )
            is_owner = (lines["line_hash"] == owners["line_hash"]) & lines[
                "doc_id"
            ].eqNullSafe(owners["owner"])
            duplicates = draft.replace(
                _REPEATS + batch, lines.join(owners, is_owner, "left_anti")
            )
            with session_settings(self._spark, _BUCKETED_SCAN_CONF):
                draft.tables[_HOLDERS + batch] = self._add_run(
                    draft, _TALLIES, 0, self._tallied(draft, duplicates)
                )
            draft.publish()
            self._draft = draft
        return self._draft.read(_REPEATS + batch)

    def holders(self, batch: str | None = None) -> DataFrame:
        """Return (line_hash, documents) counts for all duplicated lines, or for those in ``batch`` as of that batch."""
        if batch is not None:
            return self._draft.read(_HOLDERS + batch)
        return _TALLIES.merged(
            self._draft.scan(_TALLIES.table(_list_runs(self._draft, _TALLIES)))
        )

    def levels(self) -> list[int]:
        """Return the number of runs in each level, which is the same for both run families."""
        n_levels = sum(name.startswith(_LINES.levels) for name in self._draft.tables)
        return [
            len(self._draft.stored(f"{_LINES.levels}{level}").folders)
            for level in range(n_levels)
        ]

    def _unseen(self, draft: Draft, lines: DataFrame) -> DataFrame:
        """Return unindexed hashes and their owners. Map-side aggregation reduces even a hot key to one row per task."""
        unseen = (
            lines.groupBy("line_hash")
            .agg(F.max("doc_id").alias("owner"))
            .repartition(self._buckets, "line_hash")
        )
        for run in _list_runs(draft, _LINES):
            seen = self._scan(_LINES.table([run])).select("line_hash")
            unseen = unseen.join(seen.hint("merge"), "line_hash", "left_anti")
        return unseen

    def _tallied(self, draft: Draft, duplicates: DataFrame) -> DataFrame:
        """Add each duplicated line's document count to its previous total, which defaults to 1 for the owner."""
        doc_counts = (
            duplicates.select("line_hash", "doc_id")
            .distinct()
            .groupBy("line_hash")
            .count()
        )
        doc_counts = doc_counts.repartition(self._buckets, "line_hash").withColumn(
            "before", lit(1)
        )
        for run in _list_runs(draft, _TALLIES):
            doc_counts = doc_counts.join(
                self._scan(_TALLIES.table([run])).hint("merge"), "line_hash", "left"
            )
            doc_counts = doc_counts.withColumn(
                "before", greatest("before", "documents")
            ).drop("documents")
        return doc_counts.select(
            "line_hash", (col("before") + col("count")).alias("documents")
        )

    def _compact(self, draft: Draft, family: _RunFamily) -> None:
        for level in count():
            runs = draft.tables.get(f"{family.levels}{level}", family.table([]))
            if len(runs.folders) < self._fan_in:
                return
            self._add_run(draft, family, level + 1, family.merged(self._scan(runs)))
            draft.tables[f"{family.levels}{level}"] = family.table([])

    def _add_run(
        self, draft: Draft, family: _RunFamily, level: int, hashes: DataFrame
    ) -> StoredTable:
        """Write a run with one sorted file per bucket. ``hashes`` must already be partitioned by bucket."""
        level_name = f"{family.levels}{level}"
        run = family.table([draft.new_folder(level_name)])
        with self._declared(run) as table_name:
            hashes.write.insertInto(table_name)
        draft.attach(level_name, run)
        return run

    def _scan(self, runs: StoredTable) -> DataFrame:
        with self._declared(runs) as table_name:
            return self._spark.table(table_name)

    @contextmanager
    def _declared(self, runs: StoredTable) -> Iterator[str]:
        """Temporarily register ``runs`` as an external table, since Spark only gets bucket metadata from its catalog."""
        table_name = f"lendlake_runs_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({runs.schema}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS "
            f"LOCATION {sql_literal(table_location(self._draft, runs.folders))}"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _list_runs(draft: Draft, family: _RunFamily) -> list[str]:
    return [
        run
        for name, level in draft.tables.items()
        if name.startswith(family.levels)
        for run in level.folders
    ]
