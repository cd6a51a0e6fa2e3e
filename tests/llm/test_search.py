import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm.batches import hash_alphanumeric_tokens
from lendlake.llm.queries import similar_documents
from lendlake.llm.search import build_index, search, search_documents
from lendlake.llm.wand import (
    SCORE_UNITS,
    TopK,
    Bm25,
    Shard,
    block_max_wand,
    build_shards,
)
from lendlake.runtime import create_small_df
from tests.llm.helpers import EDGE_CASE_TEXTS, make_documents, with_colliding_columns


def count_terms(text):
    return Counter(re.findall(r"[^\W_]+", (text or "").lower()))


def brute_force_search(docs, queries, k):
    """Return the top-k (query_id, rank, doc_id, score) rows by scoring every query-document pair with BM25."""
    bags = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    avg_len = sum(bag.total() for _, bag in bags) / len(bags)

    def bm25_score(terms, bag):
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / avg_len)
        idfs = {
            term: math.log1p(
                (len(bags) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in terms & bag
        }
        return math.fsum(
            idf * bag[term] * 2.2 / (bag[term] + length_norm)
            for term, idf in idfs.items()
        )

    rows = []
    for query_id, terms in sorted(
        (query_id, count_terms(text)) for query_id, text in queries
    ):
        top_k = sorted(
            (-round(bm25_score(terms, bag), 9), doc_id)
            for doc_id, bag in bags
            if terms & bag
        )[:k]
        for rank, (neg_score, doc_id) in enumerate(top_k, start=1):
            rows.append((query_id, rank, doc_id, pytest.approx(-neg_score, abs=1e-5)))
    return rows


def zipf_text(rng, num_words):
    return " ".join(f"t{int(rng.paretovariate(0.6))}" for _ in range(num_words))


def make_queries(spark, rows):
    return with_colliding_columns(
        create_small_df(spark, rows, "query_id long, text string")
    )


@pytest.mark.parametrize("wand_terms", [0, 1000])
def test_sharded_search_matches_brute_force(spark, at_any_size, tmp_path, wand_terms):
    rng = random.Random(10)
    tied_texts = [zipf_text(rng, 9)] * 25
    docs = list(
        enumerate(
            [
                None,
                "",
                *tied_texts,
                *(zipf_text(rng, rng.randint(1, 80)) for _ in range(900)),
            ]
        )
    )
    queries = list(
        enumerate(
            [
                None,
                "",
                "unheard",
                docs[2][1],
                *(zipf_text(rng, n) for n in (1, 2, 3, 5, 9, 60) * 4),
            ]
        )
    )
    build_index(make_documents(spark, docs), shard_words=4000).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    results = search(
        index, make_queries(spark, queries), k=7, block_terms=100, wand_terms=wand_terms
    ).collect()
    assert index.count() > 6 and sorted(map(tuple, results)) == brute_force_search(
        docs, queries, 7
    )


def test_pruning_skips_most_matching_documents():
    rng = random.Random(11)
    texts = [zipf_text(rng, 40) for _ in range(8000)]
    top_k = TopK(5)
    terms = hash_alphanumeric_tokens(pa.array(["t1 t2 t90"])).values
    for row in build_shards(
        iter([pa.record_batch({"doc_id": range(8000), "text": texts})]),
        shard_words=40_000,
    ):
        Shard(
            row, terms, np.array([0.1, 0.2, 4.0]) * SCORE_UNITS, Bm25(1.2, 0.75, 40)
        ).search(np.arange(3), top_k, 0)
    assert (
        all("t90" in texts[doc_id].split() for doc_id in top_k.doc_ids)
        and top_k.scored < 400
    )


@pytest.mark.parametrize(
    ("query", "weights", "share"),
    [("t1 t2 t90", [0.1, 0.2, 4.0], 0.1), ("t1", [1.0], 0.5)],
)
def test_wand_skips_most_postings_even_when_only_block_max_pruning_applies(
    query, weights, share
):
    rng = random.Random(12)
    texts = [zipf_text(rng, 40) for _ in range(8000)]
    (row,) = build_shards(
        iter([pa.record_batch({"doc_id": range(8000), "text": texts})]),
        shard_words=10**6,
    )
    shard = Shard(
        row,
        hash_alphanumeric_tokens(pa.array([query])).values,
        np.array(weights) * SCORE_UNITS,
        Bm25(1.2, 0.75, 40),
    )
    term_indices = np.arange(len(weights))
    actual = TopK(5)
    expected = TopK(5)
    block_max_wand(
        cursors := shard.cursors(term_indices),
        row["doc_ids"].flatten().to_numpy(),
        actual,
    )
    shard.search(term_indices, expected, wand_terms=0)
    total_postings = sum(
        term in text.split() for term in query.split() for text in texts
    )
    assert actual.doc_ids.tolist() == expected.doc_ids.tolist()
    assert sum(cursor.postings_read for cursor in cursors) < share * total_postings


def test_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "needle"),
        (20, "needle"),
        (None, "needle"),
        (21, "hay " * 300_000 + "Needle"),
    ]
    queries = make_queries(
        spark, [(1, "NEEDLE!"), (1, "needle"), (None, "needle"), (2, None)]
    )
    results = search_documents(make_documents(spark, docs), queries).collect()
    assert sorted(row[:3] for row in results) == [(1, 1, 20), (1, 2, 20), (1, 3, 21)]


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_returns_no_results(spark, docs, queries):
    assert (
        search_documents(
            make_documents(spark, docs), make_queries(spark, queries)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample, sample_documents):
    docs = [(doc_id, row["text"]) for doc_id, row in sample_documents.items()]
    expected = brute_force_search(docs, [doc for doc in docs if doc[0] % 100 == 0], 10)
    assert sorted(map(tuple, similar_documents(spark, sample).collect())) == expected
