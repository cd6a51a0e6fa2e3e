"""The benchmark items in these tests are synthetic."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm import alignment
from lendlake.llm.alignment import align, score_upper_bound
from lendlake.llm.decontamination import Decontaminator
from lendlake.llm.queries import benchmark_contamination
from lendlake.runtime import create_small_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_words,
    with_colliding_columns,
)


def smith_waterman(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def make_benchmark(spark, rows):
    return with_colliding_columns(
        create_small_df(spark, list(rows), "item_id long, text string")
    )


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
@settings(deadline=None, database=None)
def test_alignment_matches_reference_smith_waterman(item, passage):
    result = align(np.array(item), np.array(passage))
    assert (
        result.score
        == smith_waterman(item, passage)
        == smith_waterman(item, passage[result.start : result.end])
    )
    assert result.score <= score_upper_bound(set(item), passage)


def test_edited_copy_detection_matches_brute_force(spark, at_any_size):
    rng = random.Random(8)
    items = [random_words(rng, rng.randint(26, 50), vocabulary=300) for _ in range(8)]
    snippets = [
        apply_random_edits(rng, rng.choice(items), num_edits)
        for num_edits in (0, 1, 3, 5, 8)
        for _ in range(4)
    ]
    snippets += [items[0][:7], items[1][5:20], items[2][::-1], items[3] + items[4], []]
    texts = [
        random_words(rng, 30, 300) + snippet + random_words(rng, 20, 300)
        for snippet in snippets
    ]
    docs = make_documents(spark, enumerate(", ".join(words).upper() for words in texts))
    matches = (
        Decontaminator()
        .matches(docs, make_benchmark(spark, enumerate(map(" ".join, items))))
        .collect()
    )
    scores = {
        (d, i): smith_waterman(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert {(row.doc_id, row.item_id): row.score for row in matches} == {
        pair: s for pair, s in scores.items() if s >= 26
    }
    assert len(matches) == 23


def test_flags_shared_text_and_detects_frequently_copied_item(spark):
    rng = random.Random(9)
    template = " ".join(random_words(rng, 15))
    items = [f"{template} {' '.join(random_words(rng, 10))}" for _ in range(30)]
    docs = make_documents(
        spark,
        [
            (0, f"Some {template} here"),
            *((n, f"{n} {items[4]}") for n in range(1, 200)),
        ],
    )
    matches = (
        Decontaminator()
        .matches(docs, make_benchmark(spark, enumerate(items)))
        .collect()
    )
    item_specific_matches = sorted(
        row[:2] + row[3:6] for row in matches if not row.is_shared_text
    )
    assert item_specific_matches == [(n, 4, 1.0, 1, 26) for n in range(1, 200)]
    assert len(matches) == 200 * 30 and {
        row.score for row in matches if row.is_shared_text
    } == {30}


def test_detection_is_independent_of_passage_frequency(spark):
    rng = random.Random(18)
    passages = {num_items: random_words(rng, 38) for num_items in (16, 17, 1000)}
    items = [
        passage + random_words(rng, 22)
        for num_items, passage in passages.items()
        for _ in range(num_items)
    ]
    texts = [
        random_words(rng, 5) + apply_random_edits(rng, passage, num_edits)
        for passage in passages.values()
        for num_edits in (0, 12)
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    matches = (
        Decontaminator()
        .matches(docs, make_benchmark(spark, enumerate(map(" ".join, items))))
        .collect()
    )
    scores = {
        (d, i): smith_waterman(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert len(matches) == 2 * len(items)
    assert {(row.doc_id, row.item_id): row.score for row in matches} == {
        pair: s for pair, s in scores.items() if s >= 26
    }


def test_span_shared_by_many_items_is_aligned_once(monkeypatch):
    calls = []
    monkeypatch.setattr(
        alignment, "align", lambda *sequences: calls.append(1) or align(*sequences)
    )
    aligner = alignment.Aligner(np.arange(1, 60))
    results = {
        aligner.best(np.r_[11:49, 100 * n : 100 * n + 22], np.array([10]), 26)
        for n in range(1, 500)
    }
    assert results == {(76, 10, 48)} and len(calls) == 1


def test_detects_short_items_and_cjk_text(spark):
    items = [
        "哪颗行星的卫星最多，请说明理由。",
        "Quantum gravity",
        "ブラックホールとは何ですか",
    ]
    texts = [
        items[0],
        "老师问哪颗行星的卫星最多并请说明理由吧",
        "On QUANTUM gravity.",
        f"質問{items[2]}",
        "gravity quantum",
        "行星很大",
    ]
    matches_df = Decontaminator().matches(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert sorted(row[:2] for row in matches_df.collect()) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 2),
    ]


def test_recall_by_edit_rate(spark):
    rng = random.Random(19)
    rates = (0.1, 0.2, 0.3, 0.4, 0.5)

    def perturb_words(words, rate):
        def edit_word(word):
            return rng.choice([[], random_words(rng, 1), [word, *random_words(rng, 1)]])

        return [
            new_word
            for word in words
            for new_word in (edit_word(word) if rng.random() < rate else [word])
        ]

    items = [
        random_words(rng, rng.randint(10, 60), vocabulary=2000) for _ in range(2000)
    ]
    texts = [perturb_words(item, rates[n % 5]) for n, item in enumerate(items)]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    matches = (
        Decontaminator()
        .matches(docs, make_benchmark(spark, enumerate(map(" ".join, items))))
        .collect()
    )
    detected_ids = {row.doc_id for row in matches if row.doc_id == row.item_id}
    contaminated_ids = [
        n
        for n, pair in enumerate(zip(items, texts))
        if smith_waterman(*pair) >= min(max(len(pair[0]), 16), 26)
    ]
    recalls = {
        rate: np.mean(
            [n in detected_ids for n in contaminated_ids if rates[n % 5] == rate]
        )
        for rate in rates
    }
    print("Recall by edit rate:", recalls)
    assert (
        len(matches) == len(detected_ids & set(contaminated_ids))
        and min(recalls.values()) >= 0.9
    )


def test_shared_passage_is_a_leak_regardless_of_item_count(spark, at_any_size):
    rng = random.Random(15)
    rare_passage, common_passage, problem, template = (
        random_words(rng, size) for size in (120, 120, 24, 15)
    )
    item_groups = (
        (rare_passage, 16, 10),
        (common_passage, 17, 10),
        (problem, 40, 2),
        (template, 20, 10),
    )
    items = [
        prefix + random_words(rng, suffix_length)
        for prefix, count, suffix_length in item_groups
        for _ in range(count)
    ]
    reworded = [
        word if position % 5 else "other"
        for position, word in enumerate(common_passage)
    ]
    leaks = [
        rare_passage,
        common_passage,
        reworded,
        common_passage[30:80],
        problem,
        items[20],
        template,
    ]
    non_leaks = [template[:9], common_passage[:5]]
    texts = [
        random_words(rng, 10) + snippet + random_words(rng, 10)
        for snippet in leaks + non_leaks
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    matches = (
        Decontaminator()
        .matches(docs, make_benchmark(spark, enumerate(map(" ".join, items))))
        .collect()
    )
    scores = {
        (d, i): smith_waterman(item, texts[d])
        for d in range(len(leaks))
        for i, item in enumerate(items)
    }
    assert len(matches) == 16 + 4 * 17 + 40 + 20
    assert {(row.doc_id, row.item_id): row.score for row in matches} == {
        pair: s for pair, s in scores.items() if s >= 26
    }


def test_detects_every_window_of_long_item(spark):
    rng = random.Random(16)
    passage = random_words(rng, 40)
    items = [passage + random_words(rng, 130) for _ in range(2)]
    texts = [passage, *(items[0][start : start + 13] for start in range(158))]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    matches = (
        Decontaminator()
        .matches(docs, make_benchmark(spark, enumerate(map(" ".join, items))))
        .collect()
    )
    scores = {
        (d, i): smith_waterman(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert len({row.doc_id for row in matches}) == len(texts)
    assert {(row.doc_id, row.item_id): row.score for row in matches} == {
        pair: s for pair, s in scores.items() if s >= 26
    }


def test_full_benchmark_dump_is_aligned_in_bounded_blocks(spark, monkeypatch):
    rng = random.Random(14)
    candidate_counts = []
    original_suspects = Decontaminator._suspects

    def record_candidate_counts(*args):
        candidates_df = original_suspects(*args)
        candidate_counts.extend(len(row.suspects) for row in candidates_df.collect())
        return candidates_df

    monkeypatch.setattr(Decontaminator, "_suspects", record_candidate_counts)
    items = [" ".join(random_words(rng, 19)) for _ in range(200)]
    dump_df = make_documents(spark, [(1, " ".join(items))])
    matches = (
        Decontaminator(block_words=100)
        .matches(dump_df, make_benchmark(spark, enumerate(items)))
        .collect()
    )
    assert sorted((row.item_id, row.start_word, row.score) for row in matches) == [
        (n, 19 * n, 38) for n in range(200)
    ]
    assert max(candidate_counts) == 5


def test_handles_edge_case_rows(spark):
    question = "Which planet has the most moons?"
    items = make_benchmark(
        spark,
        [(1, question), (1, question), (None, question), (2, None), (3, ""), (4, "?")],
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "Which planet has rings?")]
    docs = make_documents(
        spark,
        [
            *clean_rows,
            (20, question),
            (20, question),
            (None, question),
            (21, "a " * 400_000 + question),
        ],
    )
    matches = [
        (row.doc_id, row.item_id, row.start_word)
        for row in Decontaminator().matches(docs, items).collect()
    ]
    expected_offsets = {20: 0, None: 0, 21: 400_000}
    assert sorted(matches, key=str) == sorted(
        ((d, i, offset) for d, offset in expected_offsets.items() for i in (1, None)),
        key=str,
    )
    retained_rows = Decontaminator().keep_clean(docs, items).collect()
    assert sorted(retained_rows, key=str) == sorted(
        make_documents(spark, clean_rows).collect(), key=str
    )


def test_handles_empty_tables(spark):
    rows = [(1, "one two three four")]
    assert (
        Decontaminator()
        .matches(make_documents(spark, []), make_benchmark(spark, rows))
        .collect()
        == []
    )
    assert (
        Decontaminator()
        .keep_clean(make_documents(spark, rows), make_benchmark(spark, []))
        .count()
        == 1
    )


def test_query_finds_exactly_the_verbatim_leaks_in_sample(
    spark, sample, sample_documents
):
    def normalize_text(row):
        return " " + " ".join(re.findall(r"[^\W_]+", row["text"].lower())) + " "

    items = {
        row["item_id"]: normalize_text(row)
        for row in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    }
    texts = {doc_id: normalize_text(row) for doc_id, row in sample_documents.items()}
    leaks = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert leaks and sorted(
        row[:2] for row in benchmark_contamination(spark, sample).collect()
    ) == sorted(leaks)
