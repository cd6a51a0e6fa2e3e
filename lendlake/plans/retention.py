"""Warehouse storage maintenance: compact small folders and find unreferenced folders that are safe to delete."""

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import SparkSession

from lendlake.errors import ConfigurationError
from lendlake.loads.load import loading
from lendlake.sources.files import Folder
from lendlake.sources.releases import Release
from lendlake.tables import WAREHOUSE_TABLES

# Each write goes to its own folder, named after its target release number.
_WRITE_FOLDER_PATTERN = re.compile(r"(?:write=)?(\d+)-[0-9a-f]{32}")


def _iter_write_folders(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    for name in Folder(spark, folder).subfolders():
        if match := _WRITE_FOLDER_PATTERN.fullmatch(name):
            yield f"{folder}/{name}", int(match[1])
        elif not name.startswith("_") and not Folder(spark, f"{folder}/{name}").has(
            "_releases"
        ):
            yield from _iter_write_folders(spark, f"{folder}/{name}")


def find_unreferenced_folders(
    spark: SparkSession, location: str, keep_releases: int = 7
) -> list[str]:
    """Return the data folders not referenced by any of the last ``keep_releases`` releases.

    Folders written for the next release are excluded, since a running or restartable job may need them.
    """
    if keep_releases < 1:
        raise ConfigurationError("At least the latest release has to be kept.")
    latest_release = Release(spark, location)
    retained_releases = (
        Release(spark, location, number)
        for number in latest_release.numbers()[-keep_releases:]
    )
    referenced = {
        folder
        for release in retained_releases
        for table in release.tables.values()
        for folder in table.folders
    }

    unreferenced = []
    for folder, target_release in _iter_write_folders(spark, latest_release.location):
        if target_release <= latest_release.number and folder not in referenced:
            partitions = {
                f"{folder}/{name}" for name in Folder(spark, folder).subfolders()
            }
            unreferenced += (
                sorted(partitions - referenced) if partitions & referenced else [folder]
            )
    return unreferenced


def compact_tables(spark: SparkSession, location: str, max_folders: int = 8) -> None:
    """Compact each partition or unpartitioned table that spans more than ``max_folders`` folders into one folder."""
    tables_by_path = {table.path: table for table in WAREHOUSE_TABLES}
    with loading(spark, location) as load:
        for name, stored in list(load.draft.tables.items()):
            folder_counts = Counter(
                folder.rpartition("=")[2] if stored.partition_by else "0"
                for folder in stored.folders
            )
            fragmented = [
                int(partition)
                for partition, count in folder_counts.items()
                if count > max_folders
            ]
            if fragmented and name in tables_by_path:
                load.overwrite(
                    tables_by_path[name],
                    fragmented,
                    load.rows_in(tables_by_path[name], fragmented),
                )
            elif fragmented and not stored.partition_by:
                load.draft.replace(name, load.draft.read(name).hint("rebalance"))
