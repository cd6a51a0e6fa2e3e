import math
import random
from collections import Counter
from fractions import Fraction
from functools import cache
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lendlake.definitions import get_sql_definition
from lendlake.llm import scoring
from lendlake.llm.context_tree import compute_code_lengths
from lendlake.llm.queries import language_model_scores
from lendlake.llm.scoring import score_texts
from lendlake.runtime import create_small_df
from lendlake.scratch import ScratchSpace
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_match_sql,
    collect_by_id,
    make_documents,
    spaced_words,
)


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of a text and its terminator."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:n], data[pos - depth : pos][::-1], int(bits[n])) for n in range(8)
        )


@cache
def weighted(events, depth):
    """Compute the exact context tree weighting (CTW) probability of (context, bit) events recursively."""
    estimate, bit_counts = Fraction(1), [0, 0]
    for _, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
    if not depth:
        return estimate
    children = [
        tuple((c[1:], bit) for c, bit in events if c[0] == byte)
        for byte in {c[0] for c, _ in events}
    ]
    return (estimate + math.prod(weighted(child, depth - 1) for child in children)) / 2


def brute_force_bits(train_texts, text, depth):
    train_events = [
        event
        for train_text in train_texts
        for event in get_bit_contexts(train_text, depth)
    ]
    bits = 0
    for prefix, context, bit in get_bit_contexts(text, depth):
        history = tuple(event[1:] for event in train_events if event[0] == prefix)
        bits -= math.log2(
            weighted((*history, (context, bit)), depth) / weighted(history, depth)
        )
    return bits


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_reference_implementation(spark, as_if_huge, depth):
    train_texts = ["abab abab ab", "The cat, the hat", "abab", "abab", "", None]
    texts = [*train_texts, "ABab the", "zebra", *EDGE_CASE_TEXTS]
    rows = collect_by_id(
        score_texts(
            make_documents(spark, enumerate(texts)),
            col("doc_id") < len(train_texts),
            depth,
        )
    )
    counts = Counter(
        token for text in train_texts for token in (*spaced_words(text), None)
    )
    for doc_id, text in enumerate(texts):
        row, freqs = rows[doc_id], [
            counts[token] for token in (*spaced_words(text), None)
        ]
        assert row.bits == pytest.approx(
            brute_force_bits(train_texts, text, depth), rel=1e-8
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        unigram = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in freqs
        )
        assert row.unigram_log10 == pytest.approx(unigram)


def test_next_byte_probabilities_sum_to_one(spark):
    rng = random.Random(12)
    contexts = {0x6162: [0, 0, 1, 10**12], 0x6362: [0, 0, 0, 3], 0x7A7A: [0]}
    ngrams = [
        (context << 8 | byte, rng.choice(counts))
        for context, counts in contexts.items()
        for byte in range(256)
    ]
    with ScratchSpace(spark, "test") as scratch:
        bits = dict(
            compute_code_lengths(
                create_small_df(spark, ngrams, "gram long, count long"), 2, scratch
            ).collect()
        )
    for context in contexts:
        assert sum(
            2 ** -bits[context << 8 | byte] for byte in range(256)
        ) == pytest.approx(1)


def test_edge_case_rows_without_training_data(spark):
    docs = make_documents(
        spark, [(None, "é"), (1, "a b"), (1, "a b"), (2, "long " * 300_000)]
    )
    rows = score_texts(docs, lit(None).cast("boolean")).collect()
    assert sorted((row.n_bytes, row.n_tokens) for row in rows) == [
        (3, 2),
        (4, 3),
        (4, 3),
        (1_500_001, 300_001),
    ]
    assert {
        (round(row.bits_per_byte, 6), row.n_known, row.unigram_log10) for row in rows
    } == {(8, 0, 0)}


def test_duplicate_rows_are_all_counted_but_deduplicated_in_blocks(
    spark, as_if_huge, monkeypatch
):
    block_row_counts = []
    original_score_blocks = scoring._score_blocks

    def spy_score_blocks(blocks, *args):
        block_row_counts.append(blocks.count())
        return original_score_blocks(blocks, *args)

    monkeypatch.setattr(scoring, "_score_blocks", spy_score_blocks)
    rows = (
        [(1, "ab a", "en")] * 60
        + [(1, "ab a", "de")] * 2
        + [(None, "b", "en")] * 3
        + [(2, "ba", "en")]
    )
    train_texts = [text for _, text, lang in rows if lang == "en"]
    scores = score_texts(
        make_documents(spark, rows), col("lang") == "en", depth=1
    ).collect()
    assert Counter((row.doc_id, row.trains) for row in scores) == Counter(
        (n, lang == "en") for n, _, lang in rows
    )
    expected_bits = {
        doc_id: brute_force_bits(train_texts, text, 1) for doc_id, text, _ in set(rows)
    }
    assert all(
        row.bits == pytest.approx(expected_bits[row.doc_id]) and row.train_tokens == 188
        for row in scores
    )
    assert block_row_counts == [4]


def test_hot_symbol_is_split_across_groups(spark, as_if_huge, monkeypatch):
    max_group_sizes = []
    original_answers = scoring._answers

    def spy_answers(requests_df, *args):
        for key in (["is_word", "symbol"], ["is_word", "symbol", "group"]):
            max_group_sizes.append(
                requests_df.groupBy(key).count().agg(F.max("count")).first()[0]
            )
        return original_answers(requests_df, *args)

    monkeypatch.setattr(scoring, "_answers", spy_answers)
    monkeypatch.setattr(scoring, "_GROUP_BLOCKS", 3)
    texts = ["ab a", "ab b"] * 20
    scores = score_texts(
        make_documents(spark, enumerate(texts)), lit(True), depth=1, block_bytes=64
    ).collect()
    expected_bits = {text: brute_force_bits(texts, text, 1) for text in set(texts)}
    assert len(scores) == 40 and all(
        row.bits == pytest.approx(expected_bits[texts[row.doc_id]]) for row in scores
    )
    assert max_group_sizes[0] > 15 and max_group_sizes[1] <= 3


def test_empty_input_returns_no_scores(spark):
    assert score_texts(make_documents(spark, []), lit(True)).collect() == []


def test_query_matches_reference_sql_and_compresses_held_out_text(spark, sample):
    result = language_model_scores(spark, sample)
    assert_columns_match_sql(
        result, get_sql_definition(language_model_scores, "unigram_scores"), sample
    )
    assert median(row.bits_per_byte for row in result.filter("held_out").collect()) < 3
