"""Language-model scoring with byte-level context-tree weighting and an add-one-smoothed word unigram model.

Both models grow with the corpus, so neither is broadcast. Documents are hash-partitioned into blocks of bounded size.
Each block emits its vocabulary of distinct words and byte n-grams with their training counts. These are aggregated into
the models, and each block is then joined to only the model entries it needs. A symbol appears once per block regardless
of its frequency, and duplicate rows appear once in their block. The join runs in two stages, via groups of blocks, so
that symbols present in every block do not cause skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.batches import (
    RaggedArray,
    dictionary_encode,
    split_batches,
    hash_whitespace_tokens,
    concat_utf8,
    filter_windows_within_rows,
)
from lendlake.llm.context_tree import compute_code_lengths
from lendlake.llm.corpus import prepare_texts_for_python
from lendlake.operators.joins import exclude_keys, skew_aware_join, semi_join
from lendlake.scratch import ScratchSpace

# This byte never occurs in valid UTF-8. It terminates each text and pads the context before its start.
_BOUNDARY_BYTE = b"\xff"
# Sentinel word hash that marks the end of a text.
_END_TOKEN = 0
_MAX_DEPTH = 6
# Per-row overhead, added to the text size when sizing blocks.
_ROW_BYTES = 64
# Blocks per group. At the default block size, 100 TB yields about 2,000 groups.
_GROUP_BLOCKS = 4096
_SYMBOL_KEY = ["is_word", "symbol"]
_SCORES_SCHEMA = "key string, n_tokens long, n_known long, unigram_log10 double, n_bytes long, bits double"


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = hash_whitespace_tokens(texts)
    return RaggedArray(
        np.insert(words.values, words.offsets[1:], _END_TOKEN),
        words.offsets + np.arange(len(texts) + 1),
    )


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> RaggedArray:
    data, offsets = concat_utf8(
        pc.ascii_lower(texts), before=_BOUNDARY_BYTE * depth, after=_BOUNDARY_BYTE
    )
    byte_windows = np.ndarray(
        len(data), dtype=">u8", buffer=data + bytes(8), strides=(1,)
    )
    return filter_windows_within_rows(
        (byte_windows >> 8 * (7 - depth)).view(np.int64), offsets, depth + 1
    )


def _deduplicate_into_blocks(
    texts: DataFrame, rows: DataFrame, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return (key, text, weight, block) for each distinct row, where weight is its number of training occurrences.

    Duplicates are detected from the keys in ``rows``, so deduplication only shuffles the texts of duplicated rows.
    """
    duplicate_keys = scratch.table(rows.groupBy("key").count().where(col("count") > 1))
    distinct = texts.withColumn("count", lit(1).cast("long"))
    if not duplicate_keys.isEmpty():
        deduplicated = scratch.table(
            semi_join(texts, duplicate_keys, "key")
            .dropDuplicates(["key"])
            .join(duplicate_keys, "key")
        )
        distinct = exclude_keys(distinct, duplicate_keys, "key").unionByName(
            deduplicated
        )

    total_bytes = rows.agg(F.sum("size")).first()[0] or 0
    block_count = max(
        math.ceil(total_bytes / block_bytes),
        2 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    weight = when(col("trains"), col("count")).otherwise(0)
    block = pmod(xxhash64("key"), lit(block_count))
    return distinct.select("key", "text", weight.alias("weight"), block.alias("block"))


def _build_block_vocabularies(blocks: DataFrame, depth: int) -> DataFrame:
    """Return (block, is_word, symbol, count) for each distinct symbol in a block, counting only training texts."""

    def count_symbols(block: pa.Table) -> pa.Table:
        parts = []
        for batch in split_batches(block.to_batches()):
            weights = batch["weight"].to_numpy().astype(float)
            for is_word, symbols in (
                (True, _tokenize(batch["text"])),
                (False, _extract_byte_ngrams(batch["text"], depth)),
            ):
                distinct, codes = dictionary_encode(symbols.values)
                counts = np.bincount(codes, np.repeat(weights, symbols.sizes)).astype(
                    np.int64
                )
                parts.append(
                    pa.table(
                        {
                            "is_word": np.full(len(counts), is_word),
                            "symbol": distinct,
                            "n": counts,
                        }
                    )
                )
        sums = (
            pa.concat_tables(parts)
            .group_by(["is_word", "symbol"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "count"}).append_column(
            "block", pa.repeat(block["block"][0], len(sums))
        )

    return blocks.groupBy("block").applyInArrow(
        count_symbols, "is_word boolean, symbol long, count long, block long"
    )


def _answers(asked: DataFrame, asking_groups: DataFrame, model: DataFrame) -> DataFrame:
    """Look up the model entry for each row of the block vocabularies in ``asked``.

    Joining via the group vocabularies in ``asking_groups`` limits skew: rows per join key are bounded by the number of
    groups in the first join, and by the number of blocks per group in the second.
    """
    group_entries = asking_groups.drop("count").join(model, _SYMBOL_KEY)
    return (
        asked.drop("count").join(group_entries, [*_SYMBOL_KEY, "group"]).drop("group")
    )


def _score_blocks(blocks: DataFrame, entries: DataFrame, depth: int) -> DataFrame:
    def score_block(block: pa.Table, model: pa.Table) -> pa.Table:
        word_model, ngram_model = (
            _ModelSlice(model.filter(pc.field("is_word") == is_word))
            for is_word in (True, False)
        )
        parts = []
        for batch in split_batches(block.to_batches()):
            tokens = _tokenize(batch["text"])
            ngrams = _extract_byte_ngrams(batch["text"], depth)
            unigram_log10, n_known = word_model.sums(tokens, "value", "known")
            (bits,) = ngram_model.sums(ngrams, "value")
            columns = {
                "n_tokens": tokens.sizes,
                "n_known": n_known.astype(np.int64),
                "unigram_log10": unigram_log10,
            }
            columns |= {"n_bytes": ngrams.sizes, "bits": bits}
            parts.append(pa.table({"key": batch["key"], **columns}))
        return pa.concat_tables(parts)

    return (
        blocks.groupBy("block")
        .cogroup(entries.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


class _ModelSlice:
    """The subset of a model's entries needed to score one block."""

    def __init__(self, rows: pa.Table):
        self._places = pd.Index(rows["symbol"].to_numpy())
        self._columns = {
            name: rows[name].to_numpy().astype(float) for name in ("value", "known")
        }

    def sums(self, symbols: RaggedArray, *column_names: str) -> Iterator[np.ndarray]:
        """Sum each given column over each text's symbols. Relies on every text having at least its end marker."""
        indices = self._places.get_indexer(symbols.values)
        return (
            np.add.reduceat(self._columns[name][indices], symbols.offsets[:-1])
            for name in column_names
        )


def score_texts(
    docs: DataFrame, trains: Column, depth: int = 3, block_bytes: int = 12 * 2**20
) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) where ``trains`` is true, then score every row.

    ASCII letters are lowercased and text is never truncated. Besides doc_id and trains, the output columns are:

    ``n_bytes``, ``bits``, ``bits_per_byte``, ``log10_probability``
        the number of UTF-8 bytes plus one end marker, and their code length under context trees of ``depth`` bytes.
        The trees are built from the full training set and do not adapt to the text being scored.
    ``n_tokens``, ``n_known``, ``train_tokens``, ``unigram_log10``
        the number of words (split on ASCII whitespace) plus one end token, how many of those occur in training, the
        total training token count, and the log probability under add-one smoothing with one out-of-vocabulary type.

    Null text is treated as empty, so only its end marker is scored. A null ``trains`` is treated as false. With no
    training rows, each byte costs 8 bits. Duplicate rows are each counted and scored, and null ids are kept. Empty
    input returns no rows.
    """
    if not 0 <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {_MAX_DEPTH}.")
    texts = prepare_texts_for_python(docs, coalesce(trains, lit(False)).alias("trains"))
    # Keep the id unhashed in the key so that rows with different ids never collide, regardless of corpus size.
    texts = texts.withColumn(
        "key", concat_ws(":", "doc_id", F.hex(xxhash64("text", "trains")))
    )
    size = (octet_length("text") + _ROW_BYTES).alias("size")
    row_id = monotonically_increasing_id().alias("serial")

    with ScratchSpace(docs.sparkSession, "scoring") as scratch:
        rows = scratch.table(texts.select("doc_id", "trains", "key", size, row_id))
        blocks = _deduplicate_into_blocks(texts, rows, block_bytes, scratch)
        block_vocab = scratch.table(_build_block_vocabularies(blocks, depth))
        block_vocab, total = block_vocab.withColumn(
            "group", expr(f"block div {_GROUP_BLOCKS}")
        ), F.sum("count").alias("count")
        group_vocab = scratch.table(
            block_vocab.groupBy(*_SYMBOL_KEY, "group").agg(total)
        )
        counts = scratch.table(group_vocab.groupBy(_SYMBOL_KEY).agg(total))
        word_counts = counts.where("is_word")
        ngram_counts = counts.where(~col("is_word"))

        train_tokens, vocab_size = word_counts.agg(
            zeroifnull(F.sum("count")), count_if(col("count") > 0)
        ).first()
        unigrams = word_counts.select(
            "is_word",
            "symbol",
            log10((col("count") + 1) / (train_tokens + vocab_size + 1)),
            col("count") > 0,
        )
        code_lengths = compute_code_lengths(
            ngram_counts.select(col("symbol").alias("gram"), "count"), depth, scratch
        )
        model = unigrams.union(
            scratch.table(code_lengths).select(lit(False), "gram", "bits", lit(True))
        )
        model = model.toDF("is_word", "symbol", "value", "known")

        entries = scratch.table(_answers(block_vocab, group_vocab, model))
        scores_by_key = scratch.table(_score_blocks(blocks, entries, depth))
        scores = skew_aware_join(
            rows, scores_by_key, "key", spread_by="serial", how="inner"
        ).withColumns(
            {
                "train_tokens": lit(train_tokens).cast("long"),
                "bits_per_byte": col("bits") / col("n_bytes"),
                "log10_probability": -col("bits") * math.log10(2),
            }
        )
        return scratch.result(scores.drop("key", "size", "serial"))
