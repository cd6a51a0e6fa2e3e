"""Exact top-k BM25 search over a sharded inverted index.

Shards are built in the tasks that read the documents, so postings are never shuffled and frequent terms cause no skew.
Every shard is searched with corpus-wide term weights and average document length, so the merged result matches that
of a single index over all documents.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    row_number,
)

from lendlake.llm.batches import (
    RaggedArray,
    count_unique,
    sizes_to_offsets,
    hash_alphanumeric_tokens,
    split_batches,
)
from lendlake.llm.corpus import prepare_texts_for_python
from lendlake.llm.wand import SCORE_UNITS, SHARD_SCHEMA, TopK, Bm25, Shard, build_shards
from lendlake.operators.joins import skew_aware_join, narrowed_to
from lendlake.operators.ordering import number_rows
from lendlake.scratch import ScratchSpace


def build_index(docs: DataFrame, shard_words: int = 1_500_000) -> DataFrame:
    """Build an inverted index of ``docs`` (doc_id, text), one row per shard. Write it to a table to reuse it.

    Terms are lowercased alphanumeric tokens, and texts are not truncated. A null or empty text is indexed as an empty
    document, and duplicate rows count as separate documents. Rows with a null id are dropped because results could not
    reference them. The union of two indexes is a valid index of both corpora.
    """
    valid_docs = prepare_texts_for_python(docs).filter(col("doc_id").isNotNull())
    return valid_docs.mapInArrow(
        partial(build_shards, shard_words=shard_words), SHARD_SCHEMA
    )


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = hash_alphanumeric_tokens(batch["text"])
            yield pa.record_batch(
                {
                    "query_id": batch["query_id"].take(tokens.owners()),
                    "term": tokens.values,
                }
            )

    valid_queries = prepare_texts_for_python(queries, id_column="query_id").filter(
        col("query_id").isNotNull()
    )
    return valid_queries.mapInArrow(tokenize, "query_id long, term long").distinct()


def _compute_idf(index: DataFrame, terms: DataFrame, num_docs: int) -> DataFrame:
    """Compute the inverse document frequency of ``terms`` across all shards. The result may include other terms."""
    posting_sizes = index.select(inline(arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    doc_freq = F.sum("size")
    idf = log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        narrowed_to(posting_sizes, terms, "term")
        .groupBy("term")
        .agg((idf * SCORE_UNITS).alias("weight"))
    )


def _split_query_blocks(terms: DataFrame, block_size: int) -> Iterator[DataFrame]:
    """Yield blocks of whole queries, each with at most ``block_size`` terms in addition to those of its first query."""
    numbered = number_rows(
        terms.select("query_id", "term"), ["query_id", "term"], "place", start=0
    )
    boundaries = (
        numbered.filter((col("place") > 0) & (col("place") % block_size == 0))
        .select("query_id")
        .collect()
    )
    lower_bound_filter = lit(True)
    for boundary in sorted({row.query_id for row in boundaries}):
        yield terms.filter(lower_bound_filter & (col("query_id") < boundary))
        lower_bound_filter = col("query_id") >= boundary
    yield terms.filter(lower_bound_filter)


def _search_block(
    index: DataFrame,
    block: DataFrame,
    bm25: Bm25,
    k: int,
    wand_terms: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Search all shards for one block of queries. Each task reuses its top-k score thresholds across shards."""
    rows = block.toArrow().sort_by("query_id")
    query_ids, term_counts = count_unique(rows["query_id"].to_numpy())
    terms, first_rows, term_indices = np.unique(
        rows["term"].to_numpy(), return_index=True, return_inverse=True
    )
    broadcast_queries = index.sparkSession.sparkContext.broadcast(
        (
            query_ids,
            term_indices,
            sizes_to_offsets(term_counts),
            terms,
            rows["weight"].to_numpy()[first_rows],
        )
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, term_indices, offsets, terms, weights = broadcast_queries.value
        queries = RaggedArray(term_indices, offsets).rows()
        top_ks = [TopK(k) for _ in query_ids]
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            shard = Shard(row, terms, weights, bm25)
            for query, top_k in zip(queries, top_ks):
                shard.search(query, top_k, wand_terms)
            del shard
        if top_ks:
            hits = [
                np.concatenate([top_k.doc_ids for top_k in top_ks]),
                np.concatenate([top_k.scores for top_k in top_ks]),
            ]
            hit_query_ids = np.repeat(
                query_ids, [len(top_k.scores) for top_k in top_ks]
            )
            yield pa.record_batch(
                [hit_query_ids, *hits], ["query_id", "doc_id", "score"]
            )

    results = scratch.table(
        _rank_top_k(
            index.mapInArrow(search_shards, "query_id long, doc_id long, score double"),
            k,
        )
    )
    broadcast_queries.destroy()
    return results


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    ranked = hits.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select(
        "query_id", "rank", "doc_id", (col("score") / SCORE_UNITS).alias("score")
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1_000_000,
    wand_terms: int = 16,
) -> DataFrame:
    """Return the top ``k`` documents for each of ``queries`` (query_id, text): query_id, rank (1-based), doc_id, score.

    Each distinct query term counts once, with the weight ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are broken by
    doc_id. Only documents that match at least one term are returned, so a null or empty query yields no rows. Rows with
    the same query_id form one query, and rows with a null query_id are dropped. An empty index returns no rows.

    :param index: a materialized result of :func:`build_index`.
    :param block_terms: queries are broadcast in blocks of at most this many terms plus one query, to bound the size.
    :param wand_terms: queries with more terms use MaxScore; see :mod:`lendlake.llm.wand`. Does not affect results.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    num_docs, mean_length = (
        index.select(explode("lengths").alias("n")).agg(count("n"), avg("n")).first()
    )
    bm25 = Bm25(k1, b, mean_length or 1.0)
    with ScratchSpace(index.sparkSession, "search") as scratch:
        terms = scratch.table(_extract_query_terms(queries))
        weights = scratch.table(_compute_idf(index, terms, num_docs))
        weighted = skew_aware_join(
            terms, weights, "term", spread_by="query_id", how="inner"
        )
        weighted = scratch.table(weighted.select("query_id", "term", "weight"))
        results = [
            _search_block(index, block, bm25, k, wand_terms, scratch)
            for block in _split_query_blocks(weighted, block_terms)
        ]
        return scratch.result(reduce(DataFrame.union, results))


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Build a temporary index of ``docs`` and run :func:`search` on it."""
    with ScratchSpace(docs.sparkSession, "index") as scratch:
        return search(scratch.table(build_index(docs)), queries, k)
