"""Command-line interface for the corpus operators. See ``python -m lendlake.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lendlake.llm import queries
from lendlake.runtime import build_session

JOBS = (
    queries.license_scan,
    queries.benchmark_contamination,
    queries.secret_scan,
    queries.similar_documents,
    queries.language_id,
    queries.url_filter,
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.sequence_packing,
    queries.stratified_shards,
    queries.embedding_clusters,
    queries.conversation_edits,
    queries.shared_line_removal,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lendlake.llm", description="Run one corpus operator over whole tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="folder with the tables as <name>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
