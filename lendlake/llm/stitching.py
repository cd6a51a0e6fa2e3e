"""Parallel Viterbi decoding of chunked conversations, using rank convergence (Maleki, Musuvathi and Mytkowicz, 2014).

1. Each chunk runs the backward pass from a speculative cost vector, as if it were the last in its conversation.
2. In a fix-up pass, a chunk whose successor starts with a different vector is recomputed from that vector until its
   vectors differ from the previous ones only by constants. This takes a few well-formed messages, so one pass is
   usually enough.
3. Some sequences never converge, such as a million messages with the same role. They would need one pass per chunk,
   so after a few passes their chunks are tabulated for every end vector and composed by pointer jumping, which is
   also exact.
4. The state in which the minimum-cost path enters each chunk is composed from the stitched costs in the same way.

Each row is one chunk, and chunks are only joined pairwise, so no task has to load a whole conversation.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    element_at,
    isnull,
    lit,
    size,
    transform,
    when,
)

from lendlake.llm.viterbi import AT_END, START, STATES, Lattice
from lendlake.scratch import ScratchSpace

CHUNK_KEY = ["conversation", "chunk"]


def _numbers(func: Callable[..., list[int]], *args: Column | str) -> Column:
    @arrow_udf("array<int>")
    def apply_per_chunk(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), pa.list_(pa.int32())
        )

    return apply_per_chunk(*args)


def _with_neighbour_value(
    chunks: DataFrame, neighbours: DataFrame, distance: int, value: Column
) -> DataFrame:
    """Add ``value`` from the chunk at offset ``distance`` in the same conversation, or null if there is none."""
    shifted = neighbours.select(
        "conversation", (col("chunk") - distance).alias("chunk"), value
    )
    return chunks.join(shifted, CHUNK_KEY, "left")


def _composed(links: DataFrame, direction: int, scratch: ScratchSpace) -> DataFrame:
    """Resolve each chunk's ``outcome`` by pointer jumping over ``outcomes``, its lookup table from input to output.

    A chunk's input is the outcome of the chunk at offset ``direction``. If there is none, its table must be constant.
    """
    outcomes = col("outcomes")
    is_unresolved = array_min(outcomes) != array_max(outcomes)
    composed = when(
        is_unresolved, transform("received", lambda value: outcomes[value])
    ).otherwise(outcomes)
    links = scratch.table(links.select(*CHUNK_KEY, outcomes))
    distance = direction
    while not links.filter(is_unresolved).isEmpty():
        joined = _with_neighbour_value(
            links, links, distance, outcomes.alias("received")
        )
        links = scratch.table(joined.select(*CHUNK_KEY, composed.alias("outcomes")))
        distance = 2 * distance
    return links.select(*CHUNK_KEY, outcomes[0].alias("outcome"))


def _pin_outcomes(outcomes: Column, value: int) -> Column:
    """Return a constant lookup table for a chunk whose input is known to be ``value``."""
    return array_repeat(outcomes[value], size(outcomes))


def _compute_backward_costs(
    chunks: DataFrame, lattice: Lattice, fix_up_passes: int, scratch: ScratchSpace
) -> DataFrame:
    """Add the exact backward cost ``vectors`` and an ``is_last`` flag to each chunk."""
    end_vector = coalesce("next_start", lit(AT_END))
    is_stale = end_vector != element_at("vectors", -1)

    def with_next_start(costs: DataFrame) -> DataFrame:
        return _with_neighbour_value(
            costs, costs, 1, col("vectors")[0].alias("next_start")
        )

    def recompute_costs(costs: DataFrame) -> DataFrame:
        vectors = _numbers(lattice.backward, "symbols", end_vector, "vectors").alias(
            "vectors"
        )
        return scratch.table(
            costs.select(
                *chunks.columns, vectors, isnull("next_start").alias("is_last")
            )
        )

    costs = scratch.table(
        chunks.withColumn("vectors", _numbers(lattice.backward, "symbols", lit(AT_END)))
    )
    for _ in range(fix_up_passes):
        costs = recompute_costs(with_next_start(costs))
        if with_next_start(costs).filter(is_stale).isEmpty():
            return costs

    tabulated = costs.withColumn(
        "outcomes", _numbers(lattice.first_vectors, "symbols", "vectors")
    )
    pinned_outcomes = when(
        col("is_last"), _pin_outcomes(col("outcomes"), AT_END)
    ).otherwise(col("outcomes"))
    start_vectors = _composed(
        tabulated.withColumn("outcomes", pinned_outcomes), 1, scratch
    )
    return recompute_costs(
        _with_neighbour_value(
            costs, start_vectors, 1, col("outcome").alias("next_start")
        )
    )


def stitch_chunks(
    chunks: DataFrame, lattice: Lattice, fix_up_passes: int, scratch: ScratchSpace
) -> DataFrame:
    """Add the columns needed to decode each chunk independently: entry ``state``, ``end`` vector and ``is_last``.

    :param chunks: conversation, chunk (consecutive within a conversation), symbols, and any additional columns.
    """

    def compute_exit_states(
        symbols: str, vectors: list[int], is_first: bool
    ) -> list[int]:
        return [
            lattice.trace(symbols, vectors, START if is_first else state)[1]
            for state in STATES
        ]

    costs = _compute_backward_costs(chunks, lattice, fix_up_passes, scratch)
    with_previous = _with_neighbour_value(
        costs, costs, -1, lit(True).alias("has_previous")
    )
    outcomes = _numbers(
        compute_exit_states, "symbols", "vectors", isnull("has_previous")
    )
    exit_states = _composed(with_previous.withColumn("outcomes", outcomes), -1, scratch)
    return _with_neighbour_value(costs, exit_states, -1, col("outcome")).select(
        *chunks.columns,
        coalesce("outcome", lit(START)).alias("state"),
        element_at("vectors", -1).alias("end"),
        "is_last",
    )
