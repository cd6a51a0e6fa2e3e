"""Queries that run the corpus operators with production settings over the full tables in a directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages`` (page_id,
url), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
See each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    sort_array,
    transform,
)

from lendlake.llm.clustering import KMeans
from lendlake.llm.conversations import ConversationRepair
from lendlake.llm.corpus import read_table, sanitize_text
from lendlake.llm.decontamination import Decontaminator
from lendlake.llm.jaccard import JaccardJoin
from lendlake.llm.language import identify_languages, train_prototypes
from lendlake.llm.licenses import scan_licenses
from lendlake.llm.line_dedup import LineDeduplicator
from lendlake.llm.packing import tokenize_and_split, pack_pieces
from lendlake.llm.scoring import score_texts
from lendlake.llm.search import search_documents
from lendlake.llm.secret_samples import build_labelled_samples
from lendlake.llm.secret_scan import (
    RANDOM_KIND,
    SIGNATURES,
    scan_secrets,
    train_secret_model,
)
from lendlake.llm.sharding import assign_shards
from lendlake.llm.urls import ALLOW, BLOCK, SiteRule, filter_urls

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
SHARDS = 40
RECORD_HEADER_BYTES = 16
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. A null id gives a null fold, so its ``held_out`` is null."""
    return crc32(col("doc_id").cast("string")) % n_folds


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses in each document.

    The base columns describe plain mentions of the MIT, Apache and General Public licenses, including suppressed ones.
    ``labels`` is the union of the base labels and the labels of all unsuppressed detections.
    """
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["kind"] == "mention")
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        _join_distinct_labels(col("base.label")).alias("base_labels"),
        _join_distinct_labels(concat("base.label", "licenses.label")).alias("labels"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents containing a verbatim or edited copy of a benchmark item, with one row per document and item."""
    docs = read_table(spark, sf_dir, "documents")
    items = read_table(spark, sf_dir, "benchmark")
    return Decontaminator().matches(docs, items).drop("row_key")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the signature matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, sf_dir, "documents")
    return scan_secrets(docs, train_secret_model(build_labelled_samples(docs))).select(
        "doc_id",
        *(count_secrets(signature.kind) for signature in SIGNATURES),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on four of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_languages(docs, train_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL using the site rules and the default vocabulary."""
    verdicts = filter_urls(read_table(spark, sf_dir, "pages"), SITE_RULES)
    return verdicts.withColumns(
        {name: array_join(name, ",") for name in ("strict_terms", "soft_terms")}
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, including self-matches, for each document whose id is divisible by 100."""
    docs = read_table(spark, sf_dir, "documents")
    queries = docs.filter(col("doc_id") % 100 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search_documents(docs, queries, k=10)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on 5-word shingles.

    ``representative_id`` is the first document with the same shingles, and ``component_id`` is its connected component.
    """
    return JaccardJoin().groups(read_table(spark, sf_dir, "documents")).drop("row_key")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context-tree and unigram models trained on six of seven folds."""
    held_out = _assign_fold(7) == 2
    return score_texts(read_table(spark, sf_dir, "documents"), trains=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_table(spark, sf_dir, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards with equal row counts, stratified by source.

    Changing the shard count rebuilds every shard, so ``grown_shard`` is null.
    """
    size = octet_length(sanitize_text()).cast("long") + RECORD_HEADER_BYTES
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        size.alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(records, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means (8 clusters, 10 iterations) and return each vector's cluster with a digest of its centroid.

    ``cluster_inertia`` and ``inertia`` are the sums of squared distances within the vector's cluster and across all
    clusters. Each is null on 64-bit overflow.
    """
    centroids, assignments = KMeans().cluster(read_table(spark, sf_dir, "embeddings"))
    centroid_strings = lit(
        [",".join(map(str, centroid)) for centroid in centroids.tolist()]
    ).cast("array<string>")
    cluster_inertia = F.sum(
        coalesce(
            col("distance").cast("decimal(20,0)"), lit(str(2**63)).cast("decimal(20,0)")
        )
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        cluster_inertia.try_cast("long").alias("cluster_inertia"),
        F.sum(cluster_inertia)
        .over(Window.partitionBy())
        .try_cast("long")
        .alias("inertia"),
        sha2(get(centroid_strings, "cluster"), 256).alias("centroid_sha256"),
    )
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        *assignments.columns, *cluster_stats.columns[1:]
    )


def conversation_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message with its edit in the conversation's minimum-cost repair, and its repaired role and text."""
    return ConversationRepair().edits(read_table(spark, sf_dir, "conversations"))


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate shared lines, returning each document's total and dropped line counts and a digest of the result.

    A line is shared if it has at least 40 characters and occurs in at least five documents. Only one of them keeps it.
    """
    deduplicated = LineDeduplicator().deduplicate(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitize_text(), 256).alias("kept_sha256"),
    )
