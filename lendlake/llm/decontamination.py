"""Benchmark decontamination using n-gram seeds and Smith-Waterman alignment.

1. Each test item contributes its rarest n-grams as seeds, plus its other n-grams if they alone could produce a match.
2. Every document n-gram is checked against a Bloom filter of the seeds, and those that pass are joined to the seeds.
3. The passages around the hits are aligned with their items, tolerating word substitutions, insertions and deletions.
   Every alignment that reaches the minimum score is a match, even if the same passage matches several items.

Only the Bloom filter is broadcast, and its size is bounded, so the benchmark can be arbitrarily large.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    col,
    collect_list,
    collect_set,
    count_distinct,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendlake.llm.alignment import MATCH, Aligner
from lendlake.llm.batches import (
    ngram_hashes,
    to_ragged_array,
    split_batches,
    hash_word_ngrams,
    hash_multilingual_tokens,
)
from lendlake.llm.corpus import (
    row_key,
    prepare_texts_for_python,
    unwrap_rows,
    wrap_rows,
)
from lendlake.operators.joins import exclude_keys, skew_aware_join, semi_join
from lendlake.scratch import ScratchSpace

_MAX_BLOOM_FILTER_WORDS = 2**22
_INTEGER_COLUMNS = ("row_key", "doc_id", "item", "score", "start_word", "end_word")
_ALIGNMENT_SCHEMA = pa.schema(
    {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "is_shared_text": pa.bool_()}
)


def _get_bloom_positions(
    ngrams: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's Bloom filter word index and three-bit mask. ``num_words`` must be a power of two."""
    return (ngrams >> 18) & (num_words - 1), (1 << (ngrams & 63)) | (
        1 << (ngrams >> 6 & 63)
    ) | (1 << (ngrams >> 12 & 63))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    num_words = min(2 ** seeds.count().bit_length(), _MAX_BLOOM_FILTER_WORDS)

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_get_bloom_positions(batch["seed"].to_numpy(), num_words)),
                ["word", "bits"],
            )

    positions = seeds.select("seed").mapInArrow(
        compute_positions, "word long, bits long"
    )
    word_masks = positions.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(num_words, dtype=np.int64)
    bloom[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom


@dataclass(frozen=True)
class Decontaminator:
    """Finds copies of benchmark test items in documents.

    A passage matches if its alignment scores at least as high as a verbatim copy of ``least_share`` of the item. The
    required length is at least ``least_words`` words (or the whole item, if shorter) and is capped at ``sure_words``.

    :param block_words: a document's candidate items are grouped into blocks of this many words and seed hits, plus at
        most one extra item. This bounds the row size and never affects the result.
    """

    seed_words: int = 3
    least_share: float = 0.5
    least_words: int = 8
    sure_words: int = 13
    block_words: int = 100_000

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return one row per document in ``docs`` (doc_id, text) and item in ``items`` (item_id, text) it contains.

        The columns are doc_id, item_id, score (+2 per matching word, -1 otherwise), similarity (1 for a verbatim copy),
        start_word and end_word of the best match (zero-based, end exclusive), is_shared_text and row_key.
        ``is_shared_text`` means the document has none of the item's rarest n-grams, so the match is a template or a
        passage that the item shares with other items. Clean documents and empty inputs produce no rows.

        Case and punctuation are ignored, and in scripts without spaces each character is a word. Texts are never
        truncated. An item with fewer than ``seed_words`` words matches where all of them appear consecutively. Texts
        without words match nothing. Duplicate rows count once, and null ids are passed through.
        """
        texts = prepare_texts_for_python(docs, row_key().alias("row_key"))
        hashed_items = prepare_texts_for_python(items, id_column="item_id").withColumn(
            "item", xxhash64("text")
        )
        with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
            tokenized_items = scratch.table(
                self._worded(hashed_items.select("item", "text").distinct())
            )
            seeds = scratch.table(self._seeds(tokenized_items, scratch))
            candidates = scratch.table(self._candidates(texts, seeds, scratch))
            alignments = scratch.table(
                self._aligned(texts, candidates, tokenized_items)
            )

            item_sizes = tokenized_items.select(
                "item", size("words").alias("item_words")
            )
            item_lookup = scratch.table(
                hashed_items.select("item", "item_id")
                .distinct()
                .join(item_sizes, "item")
            )
            similarity = (col("score") / (MATCH * col("item_words"))).alias(
                "similarity"
            )
            rows = skew_aware_join(
                alignments, item_lookup, "item", spread_by="row_key", how="inner"
            )
            columns = (
                "doc_id",
                "item_id",
                "score",
                similarity,
                "start_word",
                "end_word",
                "is_shared_text",
                "row_key",
            )
            return scratch.result(rows.select(*columns))

    def keep_clean(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, with all their columns, for which :meth:`matches` finds no item.

        Few documents are contaminated, so the corpus is filtered at the scan to avoid a shuffle.
        """
        return unwrap_rows(
            exclude_keys(
                wrap_rows(docs, row_key().alias("row_key")),
                self.matches(docs, items),
                "row_key",
            )
        )

    def _worded(self, items: DataFrame) -> DataFrame:
        n = self.seed_words

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words = hash_multilingual_tokens(batch["text"])
                ngrams = to_ragged_array(
                    [
                        ngram_hashes(item, min(n, len(item)) or n)
                        for item in words.rows()
                    ]
                )
                yield pa.record_batch(
                    {
                        "item": batch["item"],
                        "words": words.to_arrow(),
                        "ngrams": ngrams.to_arrow(),
                    }
                )

        return items.mapInArrow(
            tokenize, "item long, words array<long>, ngrams array<long>"
        )

    def _seeds(self, tokenized_items: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Select seeds as (seed, width, item, item_place, shared). An n-gram is ``shared`` if its item has a rarer one.

        Shared text that is too short to match on its own yields no seeds, since any match must then include some of the
        item's own text. Frequency is measured in the benchmark: in the corpus, the most leaked items would look common.
        """
        width = least(size("words"), lit(self.seed_words))
        min_score = self._least_score(size("words"))
        ngram = posexplode("ngrams").alias("item_place", "seed")
        item_ngrams = tokenized_items.select(
            "item", width.alias("width"), min_score.alias("least_score"), ngram
        )
        ngram_counts = scratch.table(
            item_ngrams.groupBy("seed").agg(count_distinct("item").alias("holders"))
        )

        coverage_window = Window.partitionBy("item", "shared")
        position_delta = col("item_place") - lag("item_place").over(
            coverage_window.orderBy("item_place")
        )
        return (
            skew_aware_join(item_ngrams, ngram_counts, "seed", spread_by="item")
            .withColumn(
                "shared",
                col("holders") > F.min("holders").over(Window.partitionBy("item")),
            )
            .withColumn("new_words", least(position_delta, lit(self.seed_words)))
            .withColumn("cover", F.sum("new_words").over(coverage_window))
            .where(~col("shared") | (MATCH * col("cover") >= col("least_score")))
            .select("seed", "width", "item", "item_place", "shared")
        )

    def _candidates(
        self, texts: DataFrame, seeds: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Find candidate pairs as (row_key, item, diagonals, is_shared_text).

        A diagonal is the document offset at which a seed hit implies that the item starts.
        """
        bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))
        widths = [width for (width,) in seeds.select("width").distinct().collect()]

        def probe_bloom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                words = hash_multilingual_tokens(batch["text"])
                for ngrams in (hash_word_ngrams(words, width) for width in widths):
                    word_indices, masks = _get_bloom_positions(
                        ngrams.values, len(bloom.value)
                    )
                    hit_indices = np.flatnonzero(
                        bloom.value[word_indices] & masks == masks
                    )
                    rows = (
                        np.searchsorted(ngrams.offsets, hit_indices, side="right") - 1
                    )
                    columns = {
                        "seed": ngrams.values[hit_indices],
                        "place": hit_indices - ngrams.offsets[rows],
                    }
                    yield pa.record_batch(
                        {"row_key": batch["row_key"].take(rows), **columns}
                    )

        hits = scratch.table(
            texts.select("row_key", "text").mapInArrow(
                probe_bloom, "row_key long, seed long, place long"
            )
        )
        bloom.unpersist()
        diagonals = collect_set(col("place") - col("item_place")).alias("diagonals")
        return (
            skew_aware_join(hits, seeds, "seed", spread_by="row_key", how="inner")
            .groupBy("row_key", "item")
            .agg(diagonals, bool_and("shared").alias("is_shared_text"))
        )

    def _least_score(self, item_length: Column) -> Column:
        required_words = greatest(
            item_length * self.least_share, least(item_length, lit(self.least_words))
        )
        return MATCH * least(required_words, lit(self.sure_words))

    def _suspects(self, candidates: DataFrame, tokenized_items: DataFrame) -> DataFrame:
        """Group each document's candidate items into blocks, returning one (row_key, suspects) row per block."""
        array_columns = ("words", "diagonals")
        candidate = struct(
            "item",
            *array_columns,
            "is_shared_text",
            self._least_score(size("words")).alias("least_score"),
        )
        cumulative_size = F.sum(sum(map(size, array_columns))).over(
            Window.partitionBy("row_key").orderBy("item")
        )
        return (
            skew_aware_join(
                candidates,
                tokenized_items.select("item", "words"),
                "item",
                spread_by="row_key",
                how="inner",
            )
            .withColumn("block", floor(cumulative_size / self.block_words))
            .groupBy("row_key", "block")
            .agg(collect_list(candidate).alias("suspects"))
            .drop("block")
        )

    def _aligned(
        self, texts: DataFrame, candidates: DataFrame, tokenized_items: DataFrame
    ) -> DataFrame:
        def align_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                rows = []
                aligners = map(Aligner, hash_multilingual_tokens(batch["text"]).rows())
                for aligner, row in zip(
                    aligners, batch.drop_columns("text").to_pylist()
                ):
                    for item, words, diagonals, is_shared_text, min_score in map(
                        dict.values, row["suspects"]
                    ):
                        if alignment := aligner.best(
                            np.array(words), np.array(diagonals), min_score
                        ):
                            values = (
                                row["row_key"],
                                row["doc_id"],
                                item,
                                *alignment,
                                is_shared_text,
                            )
                            rows.append(dict(zip(_ALIGNMENT_SCHEMA.names, values)))
                yield pa.RecordBatch.from_pylist(rows, _ALIGNMENT_SCHEMA)

        candidate_blocks = self._suspects(candidates, tokenized_items)
        candidate_docs = (
            semi_join(texts, candidates, "row_key")
            .dropDuplicates(["row_key"])
            .join(candidate_blocks, "row_key")
        )
        return candidate_docs.mapInArrow(
            align_candidates, from_arrow_schema(_ALIGNMENT_SCHEMA)
        )
