"""Sharding by proportional stratified interleaving.

The rows of each source are permuted by a seeded hash and spaced evenly between 0 and 1. Sorting all rows by that
fractional rank interleaves the sources, so every contiguous range has the same source mix as the full dataset. Shards
are equal-sized ranges of that order. Both rankings are range-partitioned, so skewed source sizes are not a problem.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from lendlake.llm.corpus import unwrap_rows, wrap_rows
from lendlake.operators.joins import skew_aware_join
from lendlake.operators.ordering import number_rows
from lendlake.runtime import checkpoint
from lendlake.scratch import ScratchSpace

_GOLDEN_RATIO = (1 + 5**0.5) / 2


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum_column: str = "source"
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns to ``docs``, replacing any existing columns with those names.

    Shards are numbered from 0 and differ in size by at most one row; some are empty if there are fewer rows than
    shards. Slots are consecutive from 0 within a shard. The result depends on the data and the seed, not on the
    partitioning. Null is treated as a regular stratum. Rows are permuted by a hash of ``doc_id``, with ties broken by
    their other values. Every row gets a slot regardless of its text, including duplicates. All columns are shuffled
    twice, so select only those that the shards need.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hash_columns = {"stratum": stratum_column, "draw": "doc_id"}
    rows = wrap_rows(
        docs,
        *(
            xxhash64(lit(seed), column).alias(name)
            for name, column in hash_columns.items()
        )
    )
    # Duplicate rows are interchangeable. The serial only acts as a salt that spreads them across range partitions.
    rows = checkpoint(rows.withColumn("serial", monotonically_increasing_id()))
    ranked = number_rows(
        rows, ["stratum", "draw", "content", "serial"], "rank", start=0
    )

    with ScratchSpace(docs.sparkSession, "shards") as scratch:
        strata = ranked.groupBy("stratum").agg(
            F.min("rank").alias("first"), count("*").alias("size")
        )
        strata = scratch.table(number_rows(strata, ["size", "stratum"], "number"))
        total_rows = strata.agg(F.sum("size")).first()[0] or 1

        # Give similar-sized strata evenly spread phase offsets; otherwise all tiny strata would land in the middle shard.
        phase = col("number") * _GOLDEN_RATIO % 1
        fraction = (col("rank") - col("first") + phase) / col("size")
        with_fraction = skew_aware_join(
            ranked, strata, "stratum", spread_by="rank"
        ).select("row", fraction.alias("fraction"), "rank")
        interleaved = number_rows(with_fraction, ["fraction", "rank"], "place", start=0)

    shard = _div(col("place") * num_shards, total_rows)
    slot = col("place") - _div(shard * total_rows + num_shards - 1, num_shards)
    return unwrap_rows(interleaved, shard=shard.cast("int"), slot=slot)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by ``shard``, with files and rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
