"""Exact row numbers, ranks, ntiles and lag/lead for data too large to sort in a single task.

A window function processes each window partition in one task. These operators instead range-partition the data,
compute within each range, and offset the results by the row counts of the preceding ranges.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    lag,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    rank,
    spark_partition_id,
    when,
)

from lendlake.functions import ColumnOrName
from lendlake.operators.joins import HotKeys
from lendlake.runtime import checkpoint

# Lower bound on the natural logarithm of any positive double.
_MIN_LOGARITHM = -750


def _with_partition_serials(frame: DataFrame) -> DataFrame:
    """Add the partition ID as ``_range`` and an ID that is consecutive within each partition as ``_serial``.

    The result is checkpointed because recomputing it could assign rows to different partitions.
    """
    return checkpoint(
        frame.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def _sorted_ranges(frame: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    return _with_partition_serials(
        frame.repartitionByRange(*order).sortWithinPartitions(*order)
    )


def _build_global_row_number(
    partitioned_df: DataFrame, start: int
) -> tuple[Column, int]:
    """Return an expression that converts per-partition serials to global row numbers, and the total row count."""
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    cumulative_rows = 0
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = start + cumulative_rows - first_serial
        cumulative_rows += row_count
    return col("_serial") + get(lit(offsets), "_range"), cumulative_rows


def number_rows(
    frame: DataFrame, order: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given ``order``."""
    partitioned_df = _sorted_ranges(frame, order)
    row_number, _ = _build_global_row_number(partitioned_df, start)
    return partitioned_df.withColumn(name, row_number).drop("_range", "_serial")


def assign_surrogate_keys(
    frame: DataFrame, name: str, start: int, where: Column
) -> DataFrame:
    """Assign consecutive surrogate keys to the rows that match ``where``, and null to the rest.

    As with an identity column, key order is arbitrary, which avoids the shuffle in :func:`number_rows`.
    """
    partitioned_df = _with_partition_serials(frame.sortWithinPartitions(where))
    surrogate_key, _ = _build_global_row_number(partitioned_df.filter(where), start)
    return partitioned_df.withColumn(name, when(where, surrogate_key)).drop(
        "_range", "_serial"
    )


def _band(value: Column) -> Column:
    """Return an order-preserving log-scale bucket ID. Buckets are 0.1% wide, so they are narrow at any magnitude."""
    bucket = floor((log(F.abs(value)) - _MIN_LOGARITHM) * 1000)
    return when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)


def rank_within_groups(
    frame: DataFrame, group_col: str, value: str, name: str
) -> DataFrame:
    """Add SQL ``RANK`` by ascending numeric ``value`` for a few very large groups. Neither column may contain nulls."""
    bucketed_df = frame.withColumn("_band", _band(col(value)))
    bucket_size = count("*")
    preceding_rows = (
        F.sum(bucket_size).over(Window.partitionBy(group_col).orderBy("_band"))
        - bucket_size
    )
    offsets_df = bucketed_df.groupBy(group_col, "_band").agg(
        preceding_rows.alias("_offset")
    )
    return (
        bucketed_df.withColumn(
            "_rank", rank().over(Window.partitionBy(group_col, "_band").orderBy(value))
        )
        .join(offsets_df, [group_col, "_band"])
        .select(*frame.columns, (col("_offset") + col("_rank")).alias(name))
    )


def with_ntiles(
    frame: DataFrame, measures: Mapping[str, Column], tiebreak: str, tiles: int
) -> DataFrame:
    """Add a global SQL ``NTILE`` for each numeric measure, in ascending order with ties broken by ``tiebreak``.

    The measures are unpivoted and sorted together only to find the tile boundaries. Each row is then compared with
    those boundaries, so ``frame`` itself is never reshuffled. Measures must not be null.
    """
    frame = checkpoint(frame)
    values = array(*measures.values())
    unpivoted_df = frame.select(
        posexplode(values).alias("_measure", "_value"), tiebreak
    )
    partitioned_df = _sorted_ranges(unpivoted_df, unpivoted_df.columns)
    row_number, unpivoted_count = _build_global_row_number(partitioned_df, start=1)

    row_count = unpivoted_count // len(measures)
    tile_size, remainder = divmod(row_count, tiles)
    tile_ends = {tile * tile_size + min(tile, remainder) for tile in range(1, tiles)}
    boundary_positions = [
        index * row_count + end for index in range(len(measures)) for end in tile_ends
    ]
    boundary_rows = partitioned_df.filter(row_number.isin(boundary_positions)).collect()

    def assign_tile(index: int, measure: Column) -> Column:
        exceeds_boundary = (
            (measure > row["_value"])
            | ((measure == row["_value"]) & (col(tiebreak) > row[tiebreak]))
            for row in boundary_rows
            if row["_measure"] == index
        )
        return sum((flag.cast("int") for flag in exceeds_boundary), lit(1))

    return frame.withColumns(
        {
            name: assign_tile(index, measure)
            for index, (name, measure) in enumerate(measures.items())
        }
    )


def with_lag_lead(
    frame: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    offsets: Mapping[str, int],
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Add lag/lead columns of ``value`` within each key. Offset -1 is the previous row and 1 is the next row.

    Hot keys are numbered across tasks and self-joined on row number. All other keys use a window function.

    :param skew_of: the stored table that ``frame`` was derived from, used to detect hot keys more cheaply.
    """
    window = Window.partitionBy(key).orderBy(*order)
    shifted_columns = {
        name: lag(value, -offset).over(window) for name, offset in offsets.items()
    }
    hot_keys = HotKeys(frame if skew_of is None else skew_of, key)
    if not hot_keys:
        return frame.withColumns(shifted_columns)

    is_hot = hot_keys.pieces(col(key)) > 1
    numbered_df = hot_df = number_rows(frame.filter(is_hot), [key, *order], "_position")
    for name, offset in offsets.items():
        shifted_df = numbered_df.select(
            (col("_position") - offset).alias("_position"),
            col(key).alias("_key"),
            value.alias(name),
        )
        hot_df = (
            hot_df.join(shifted_df, "_position", "left")
            .withColumn(name, when(col("_key").eqNullSafe(col(key)), col(name)))
            .drop("_key")
        )
    return (
        frame.filter(~is_hot)
        .withColumns(shifted_columns)
        .unionByName(hot_df.drop("_position"))
    )
