"""Run one operator on a full table in a corpus directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barscope.llm import queries
from barscope.session import build_session

COMMANDS = (
    queries.source_mix,
    queries.predicted_languages,
    queries.url_verdicts,
    queries.stated_licenses,
    queries.exact_copies,
    queries.token_digests,
    queries.archived_pages,
    queries.near_copies,
    queries.nearest_vectors,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m barscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "corpus", help="folder of the tables, such as documents.parquet"
        )
        subparser.add_argument("target", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session("barscope-corpus")
    args.query(spark, args.corpus).write.parquet(args.target)


if __name__ == "__main__":
    main()
