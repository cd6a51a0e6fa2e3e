"""Best-fit packing of tokenized documents into training sequences.

Packing is global, but only a histogram of piece lengths is collected to the driver. :mod:`lendlake.llm.bin_plan` builds
a plan from it, and each piece looks up its position in the plan by rank. Ranking does not shuffle the token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from lendlake.llm.batches import sizes_to_offsets, split_batches, expand_spans
from lendlake.llm.bin_plan import plan_bins
from lendlake.llm.corpus import prepare_texts_for_python, unwrap_rows, wrap_rows
from lendlake.llm.tokens import ID_TYPE, Encoder, read_tokenizer
from lendlake.operators.ordering import number_rows
from lendlake.runtime import checkpoint


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each, and split only those longer than ``capacity``.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ids (little-endian unsigned
    32-bit integers). Every piece except a document's first has exactly ``capacity`` tokens. Null or empty text yields
    only ``end_id``. Duplicate rows and null ids are processed like any other row.

    :param tokenizer_file: see :func:`lendlake.llm.tokens.read_tokenizer`.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in split_batches(batches):
            tokens = encoder.encode(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
            sizes = tokens.sizes + 1
            n_pieces = -(-sizes // capacity)
            row_indices = np.repeat(np.arange(len(sizes)), n_pieces)
            piece = expand_spans(np.zeros_like(n_pieces), n_pieces)
            end = (sizes - (n_pieces - 1) * capacity)[row_indices] + piece * capacity
            start = np.maximum(end - capacity, 0)
            byte_offsets = (sizes_to_offsets(end - start) * ID_TYPE.itemsize).astype(
                np.int32
            )
            piece_ids = pa.Array.from_buffers(
                pa.binary(),
                len(row_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )
            columns = {
                "piece": piece.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": piece_ids,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(row_indices), **columns}
            )

    return prepare_texts_for_python(docs).mapInArrow(
        split_into_pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` (doc_id, piece, length), keeping all columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are ordered by row hash,
    which makes the result independent of partitioning and mixes adjacent documents. Existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns no rows.
    """
    rows = checkpoint(
        wrap_rows(
            pieces,
            col("length").alias("size"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    histogram = dict(
        rows.groupBy(least(zeroifnull("size"), lit(capacity + 1))).count().collect()
    )
    plan = sorted(plan_bins(histogram, capacity))
    # Identical rows are interchangeable. Sorting by serial only lets large groups of them span range partitions.
    ranked = number_rows(
        rows.drop("row"), ["size", "content", "serial"], "rank", start=0
    )
    size, count, first_bin, per_bin, offset = (
        np.array(plan, dtype=np.int64).reshape(-1, 5).T
    )
    first_rank = sizes_to_offsets(count)

    @arrow_udf("sequence_id long, offset long")
    def assign_position(ranks: pa.Array) -> pa.Array:
        plan_index = np.searchsorted(first_rank, ranks.to_numpy(), side="right") - 1
        bin_index, index_in_bin = np.divmod(
            ranks.to_numpy() - first_rank[plan_index], per_bin[plan_index]
        )
        columns = [
            first_bin[plan_index] + bin_index,
            offset[plan_index] + index_in_bin * size[plan_index],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    assigned = rows.join(
        ranked.select("serial", assign_position("rank").alias("place")), "serial"
    )
    return unwrap_rows(
        assigned, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, the concatenated token ids, and its pieces' doc_ids and offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids.alias("ids"), "pieces.doc_id", "pieces.offset")
        .withColumnsRenamed({"doc_id": "doc_ids", "offset": "offsets"})
    )
