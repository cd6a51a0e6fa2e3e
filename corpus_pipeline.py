"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, including any extra columns, and all of them accept an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lendlake.llm.corpus import read_table
from lendlake.llm.decontamination import Decontaminator
from lendlake.llm.jaccard import JaccardJoin
from lendlake.llm.language import filter_known_languages, train_prototypes
from lendlake.llm.packing import tokenize_and_split, pack_pieces
from lendlake.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
from lendlake.llm.secret_samples import build_labelled_samples
from lendlake.llm.secret_scan import redact_secrets, train_secret_model
from lendlake.runtime import build_session
from lendlake.scratch import ScratchSpace
from lendlake.sources.files import Folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in ``lang``, or whose text is null or contains no letters.

    Documents with a null ``lang`` are still classified, but are excluded from training.
    """
    return filter_known_languages(docs, train_prototypes(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group and one copy of any duplicate row."""
    return JaccardJoin().keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a ``benchmark`` item. Null texts are kept."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any rows. Documents with no secrets, including null texts, are unchanged."""
    return redact_secrets(docs, train_secret_model(build_labelled_samples(docs)))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    pieces = tokenize_and_split(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in STAGES:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return scratch.result(docs)


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, writing each result to ``<output>/<stage>``.

    A restart skips completed stages. Results are renamed into place only once fully written, so an interrupted run
    needs no cleanup.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = Folder(spark, output)
    for name, stage in STAGES:
        if not folder.has(name):
            with folder.creating(name) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(f"{folder.url}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables, arguments.output)
