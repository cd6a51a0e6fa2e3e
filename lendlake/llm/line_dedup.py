"""Line-level deduplication: remove lines shared by many documents, such as boilerplate, from all but one of them.

Lines are identified by 128-bit hashes, so no text passes through the :class:`~lendlake.llm.line_index.LineIndex`.
The texts are read twice: once to hash their lines, and once to drop the duplicates found by the index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    concat_ws,
    lit,
    nvl2,
    percentile_approx,
    sequence,
    size,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.batches import split_batches
from lendlake.llm.corpus import (
    prepare_texts_for_python,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from lendlake.llm.line_index import LineIndex
from lendlake.operators.joins import skew_aware_join
from lendlake.scratch import ScratchSpace


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share a doc_id."""
    return xxhash64(sanitize_text()).alias("text_hash")


@dataclass(frozen=True)
class LineDeduplicator:
    """Drops lines whose key has at least ``least_length`` code points and occurs in ``least_documents`` or more documents.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and ASCII
    letters lowercased. For each key, one document keeps all of its occurrences.

    :param batches: number of doc_id ranges in which a full table is indexed, which limits the fraction of lines
        shuffled at once. It does not affect the result.
    """

    least_length: int = 40
    least_documents: int = 5
    batches: int = 4

    def __post_init__(self):
        if self.batches < 1:
            raise ValueError("batches must be at least 1.")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove each shared line in ``docs`` (doc_id, text) from all but the largest doc_id that contains it.

        All rows and columns are returned. ``text`` holds the remaining lines, ``n_lines`` the original line count and
        ``n_dropped`` the number removed; the two counts overwrite existing columns of the same name. Null or empty
        text counts as one empty line, and text with no dropped lines is unchanged. Rows with the same doc_id count as
        one document, and a null id sorts lowest. Text is never truncated, and empty input returns no rows.
        """
        with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
            lines = scratch.table(
                self._hashed_lines(docs).withColumn("batch", self._batch_numbers(docs)),
                "batch",
            )
            index = LineIndex(docs.sparkSession, scratch.path())
            batches = (
                lines.filter(col("batch") == batch_id).drop("batch")
                for batch_id in range(self.batches)
            )
            duplicates = [
                index.add(str(batch_id), batch)
                for batch_id, batch in enumerate(batches)
            ]
            return self._without(
                docs, reduce(DataFrame.union, duplicates), index.holders(), scratch
            )

    def deduplicate_batch(
        self, docs: DataFrame, index: LineIndex, batch: str
    ) -> DataFrame:
        """Incremental version of :meth:`deduplicate`: process one new batch without rereading earlier ones.

        A line is kept in the first batch that contained it. It is dropped from later batches once its document count,
        including the current batch, reaches the threshold. A doc_id must not appear in more than one batch. Rerunning
        a batch is idempotent, even after later batches have been added.
        """
        duplicates = index.add(batch, self._hashed_lines(docs))
        with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
            return self._without(docs, duplicates, index.holders(batch), scratch)

    def _batch_numbers(self, docs: DataFrame) -> Column:
        """Split doc_ids into roughly equal ranges, largest first, so a line is first seen in the batch that keeps it."""
        doc_id = col("doc_id").cast("long")
        quantiles = [i / self.batches for i in range(self.batches)]
        boundaries = (
            docs.agg(percentile_approx(doc_id, quantiles, 100)).first()[0] or []
        )[1:]
        return sum(
            (when(doc_id > boundary, 0).otherwise(1) for boundary in boundaries), lit(0)
        )

    def _hashed_lines(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, text_hash, line_no, line_hash) for each line that meets the minimum length."""

        def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
                keys = pc.ascii_trim_whitespace(lines.flatten())
                line_indices = np.flatnonzero(
                    pc.utf8_length(keys).to_numpy() >= self.least_length
                )
                row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
                hashes = map(
                    xxhash.xxh3_128_digest,
                    keys.take(line_indices).cast(pa.large_binary()).to_pylist(),
                )
                row_offsets = lines.offsets.to_numpy()[row_indices]
                columns = {
                    "line_no": line_indices - row_offsets,
                    "line_hash": pa.array(hashes, pa.binary()),
                }
                yield pa.record_batch(
                    {
                        name: batch[name].take(row_indices)
                        for name in ("doc_id", "text_hash")
                    }
                    | columns
                )

        texts = prepare_texts_for_python(docs, _text_hash())
        return texts.mapInArrow(
            hash_lines, "doc_id long, text_hash long, line_no long, line_hash binary"
        )

    def _without(
        self,
        docs: DataFrame,
        duplicates: DataFrame,
        doc_counts: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Remove from ``docs`` the lines in ``duplicates`` whose count in ``doc_counts`` meets the threshold."""
        shared_hashes = scratch.table(
            doc_counts.filter(col("documents") >= self.least_documents).select(
                "line_hash"
            )
        )
        lines_to_drop = scratch.table(
            skew_aware_join(
                duplicates,
                shared_hashes,
                "line_hash",
                spread_by="doc_id",
                how="left_semi",
            )
            .groupBy(
                concat_ws("", "doc_id").alias("document"),
                col("text_hash").alias("losing_text"),
            )
            .agg(collect_set(col("line_no").cast("int")).alias("dropped"))
        )

        join_key = concat_ws("", col("doc_id").cast("long")).alias("document")
        rows = wrap_rows(
            docs, join_key, _text_hash(), spark_partition_id().alias("origin")
        )
        is_same_text = col("text_hash") == col("losing_text")
        doc_keys = docs.select(join_key)
        rows = skew_aware_join(
            rows,
            scratch.result(lines_to_drop),
            "document",
            spread_by="origin",
            skew_of=doc_keys,
            where=is_same_text,
        )
        lines = col("lines")
        kept_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), "dropped"),
            lambda i: lines[i],
        )
        output_columns = {
            "text": nvl2(
                "dropped", array_join(kept_lines, "\n"), col("row.text").cast("string")
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": zeroifnull(array_size("dropped")).cast("long"),
        }
        rows = rows.withColumn(
            "lines", split(sanitize_text("row.text"), "\n")
        ).withColumns(output_columns)
        return unwrap_rows(rows, **{name: rows[name] for name in output_columns})
