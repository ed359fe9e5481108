"""CLI entry point: run a corpus job on a directory of input tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chatsieve.cli import run_job
from chatsieve.llm import queries
from chatsieve.session import session_builder

JOBS = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.license_scan,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.packed_sequences,
    queries.balanced_shards,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Exit with status 2 and usage on invalid arguments, or 1 if the output already exists."""
    parser = argparse.ArgumentParser(
        "chatsieve.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "--tables",
            metavar="FOLDER",
            required=True,
            help="holds NAME.parquet for each input",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            required=True,
            help="a new folder for the result",
        )
        subparser.set_defaults(function=job)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(args.function.__name__).getOrCreate()
    )
    try:
        run_job(spark, args.function, args.tables, args.output)
    except FileExistsError as error:
        parser.exit(1, f"{error}\n")


if __name__ == "__main__":
    main()
