"""Partition granularity for live views, which bounds how much data a micro-batch rewrites."""

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, hour, lit, month, pmod, year, zeroifnull

from lendlake.errors import ConfigurationError
from lendlake.sources.files import Folder

PERIODS = {"month": (month,), "day": (month, day), "hour": (month, day, hour)}

_PARTITIONING_FILE = "_partitioning.json"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning settings for a live view. Choose values that keep each partition to a few gigabytes at most.

    :param period: the granularity for time-partitioned rows: ``month``, ``day`` or ``hour``.
    :param hashes: the number of hash partitions for all other rows.
    """

    period: str = "month"
    hashes: int = 16

    def __post_init__(self):
        if self.period not in PERIODS or self.hashes < 1:
            raise ConfigurationError(
                f"period must be one of {', '.join(PERIODS)}, and hashes at least 1."
            )

    def by_time(self, time_col: str) -> Column:
        """Return the time partition as an integer such as 202412, 20241231 or 2024123123, or 0 for null input."""
        timestamp = col(time_col).cast("timestamp_ntz")
        date_parts = (extract(timestamp) for extract in PERIODS[self.period])
        return zeroifnull(
            reduce(
                lambda acc, part: acc * 100 + part,
                date_parts,
                year(timestamp).cast("long"),
            )
        )

    def by_hash(self, *key_columns: Column | str) -> Column:
        return pmod(F.hash(*key_columns), lit(self.hashes))


def resolve_partitioning(
    folder: Folder, requested: Partitioning | None
) -> Partitioning:
    """Return the partitioning saved on the view's first run. Changing it would make upserts miss existing rows."""
    if not folder.has(_PARTITIONING_FILE):
        folder.create_text(
            _PARTITIONING_FILE, json.dumps(asdict(requested or Partitioning()))
        )
    persisted = Partitioning(**json.loads(folder.read_text(_PARTITIONING_FILE)))
    if requested not in (None, persisted):
        raise ConfigurationError(
            f"The view at {folder.url} has {persisted}. For {requested}, start a new one."
        )
    return persisted
