"""Atomic commits across multiple Parquet tables.

Spark cannot overwrite two folders atomically, so jobs never overwrite data in place. A job writes new folders and
commits by creating a small numbered manifest, the *release*, that lists the folders of every table. Readers use the
latest release, so they see either all of a job's changes or none, and a job that fails midway needs no cleanup. The
folders are plain Parquet in Spark's partition layout, and a table is the union of its folders.

::

    <location>/_releases/7.json
    <location>/dim/dim_product/write=3-<uuid>/part-*.parquet
    <location>/fact/fact_loans/write=7-<uuid>/date_sk=20241231/part-*.parquet
"""

import copy
import json
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lendlake.errors import ConcurrentPublishError, InputError
from lendlake.functions import isin_integers
from lendlake.runtime import session_settings
from lendlake.sources.files import Folder
from lendlake.sources.layout import PARTITION_COLUMN, partition_column

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StoredTable(NamedTuple):
    """Table metadata: the read schema, the Parquet folders, and the partition column or expression."""

    schema: str
    folders: list[str]
    partition_by: str | None = None

    def moved(self, old_prefix: str, new_prefix: str) -> "StoredTable":
        """Return a copy with ``old_prefix`` replaced by ``new_prefix`` in its folder paths."""
        folders = [
            (
                new_prefix + folder.removeprefix(old_prefix)
                if folder.startswith(old_prefix)
                else folder
            )
            for folder in self.folders
        ]
        return self._replace(folders=folders)


def schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _numbers(log_dir: Folder) -> list[int]:
    return sorted(
        int(name.removesuffix(".json"))
        for name in log_dir.names()
        if name.endswith(".json")
    )


class Release:
    """A snapshot of the tables at a location, as of the given release number or the latest release by default."""

    def __init__(self, spark: SparkSession, location: str, number: int | None = None):
        self.spark = spark
        self._releases = Folder(spark, f"{location}/_releases")
        self.location = self._releases.url.removesuffix("/_releases")
        self.tables: dict[str, StoredTable] = {}
        self.number = max(self.numbers(), default=0) if number is None else number
        if self.number:
            self._restore(self._releases, self.number)

    def numbers(self) -> list[int]:
        """Return all release numbers at this location, oldest first."""
        return _numbers(self._releases)

    def _restore(self, log_dir: Folder, number: int) -> dict:
        if not log_dir.has(f"{number}.json"):
            raise InputError(f"{self.location} has no release {number}.")
        manifest = json.loads(log_dir.read_text(f"{number}.json"))
        self.tables = {
            name: StoredTable(**table).moved("./", f"{self.location}/")
            for name, table in manifest["tables"].items()
        }
        return manifest

    def scan(
        self, table: StoredTable, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. An unpartitioned table is treated as a single partition."""
        df = self.spark.read.schema(table.schema).parquet(
            *([] if table.partition_by else table.folders)
        )
        if not (table.partition_by and table.folders):
            return df if partitions is None or partitions else df.limit(0)
        folders_by_root = groupby(
            sorted(table.folders), lambda folder: folder.rpartition("/write=")[0]
        )
        scans = (
            self.spark.read.schema(table.schema)
            .option("basePath", root)
            .parquet(*paths)
            for root, paths in folders_by_root
        )
        partition_filter = (
            lit(True)
            if partitions is None
            else isin_integers(partition_column(table.partition_by), partitions)
        )
        # Cap listing parallelism: Spark would start one task per folder, and a fact table has at least one per day.
        with session_settings(
            self.spark,
            {
                _LISTING_PARALLELISM_KEY: str(
                    4 * self.spark.sparkContext.defaultParallelism
                )
            },
        ):
            return (
                reduce(DataFrame.unionByName, scans)
                .filter(partition_filter)
                .select(df.columns)
            )

    def stored(self, name: str) -> StoredTable:
        if name not in self.tables:
            raise InputError(f"{self.location} has no table {name}.")
        return self.tables[name]

    def read(self, name: str, partitions: Sequence[int] | None = None) -> DataFrame:
        return self.scan(self.stored(name), partitions)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are hidden from other readers until :meth:`publish`.

    A draft with a ``run_id`` checkpoints each completed :meth:`step`. A later draft with the same id resumes from
    that checkpoint, unless another release was published in between.
    """

    def __init__(self, spark: SparkSession, location: str, run_id: str | None = None):
        super().__init__(spark, location)
        self.number += 1
        self._published = dict(self.tables)
        self._lock = threading.Lock()
        self._steps: list[str] = []
        self._progress = (
            Folder(spark, f"{self.location}/_runs/{run_id}/{self.number}")
            if run_id
            else None
        )
        if self._progress and (checkpoints := _numbers(self._progress)):
            self._steps = self._restore(self._progress, checkpoints[-1])["steps"]

    def new_folder(self, name: str) -> str:
        return f"{self.location}/{name}/write={self.number}-{uuid.uuid4().hex}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: str,
    ) -> StoredTable:
        """Write rows to a new folder, or one folder per partition, without adding them to a table.

        :param partition_by: a column, or an expression precomputed in the ``part`` column, which readers do not see.
        """
        folder = self.new_folder(name)
        writer = rows.write.options(**options)
        if partition_by is None:
            writer.parquet(folder)
            return StoredTable(schema_to_ddl(rows.schema), [folder])
        partition_col = partition_column(partition_by)
        writer.partitionBy(partition_col).parquet(folder)
        partition_paths = [
            f"{folder}/{entry}"
            for entry in Folder(self.spark, folder).names()
            if entry.startswith(f"{partition_col}=")
        ]
        visible_df = (
            rows if partition_col == partition_by else rows.drop(PARTITION_COLUMN)
        )
        return StoredTable(
            schema_to_ddl(visible_df.schema), partition_paths, partition_by
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        self.tables[name] = self.write(name, rows)
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to an unpartitioned table and return them read back from storage."""
        added = self.write(name, rows)
        self.attach(name, added)
        return self.scan(added)

    def attach(
        self, name: str, added: StoredTable, instead_of: Sequence[int] = ()
    ) -> None:
        """Add written folders to a table, replacing the ``instead_of`` partitions. The table adopts their schema."""
        table = self.tables.get(name, added._replace(folders=[]))
        replaced_partitions = set(map(str, instead_of))
        if table.partition_by:
            retained_folders = [
                folder
                for folder in table.folders
                if folder.rpartition("=")[2] not in replaced_partitions
            ]
        else:
            retained_folders = [] if replaced_partitions else table.folders
        self.tables[name] = (added if added.folders else table)._replace(
            folders=[*retained_folders, *added.folders]
        )

    def step(self, name: str, action: Callable[["Draft"], object]) -> None:
        """Run one step of a job, skipping it if an earlier attempt of the same run completed it.

        The action gets an isolated copy of the draft, whose changes are merged back only on success. Steps that
        modify different tables can therefore run concurrently.
        """
        if name in self._steps:
            return
        base_tables = dict(self.tables)
        branch = copy.copy(self)
        branch.tables = dict(base_tables)
        action(branch)
        with self._lock:
            self.tables.update(
                {
                    key: table
                    for key, table in branch.tables.items()
                    if table != base_tables.get(key)
                }
            )
            for dropped_name in base_tables.keys() - branch.tables.keys():
                del self.tables[dropped_name]
            self._steps.append(name)
            if self._progress:
                self._record(self._progress, len(self._steps))

    def publish(self, written_tables: Mapping[str, StoredTable] | None = None) -> None:
        """Atomically commit all pending changes and ``written_tables``. This is a no-op if nothing changed."""
        with self._lock:
            self.tables.update(written_tables or {})
            if self.tables != self._published:
                self._record(self._releases, self.number)
                self._published = dict(self.tables)
                self.number += 1

    def _record(self, log_dir: Folder, number: int) -> None:
        # Store paths relative to the location so that a copy of the warehouse is self-contained.
        tables = {
            name: table.moved(f"{self.location}/", "./")._asdict()
            for name, table in sorted(self.tables.items())
        }
        if not log_dir.create_text(
            f"{number}.json",
            json.dumps({"steps": self._steps, "tables": tables}, indent=1),
        ):
            raise ConcurrentPublishError(
                f"Another job changed {self.location} while this one ran."
            )
