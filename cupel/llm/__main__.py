"""Run one corpus operator from the command line."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cupel.llm import queries
from cupel.session import build_session

_QUERIES = (
    queries.quality_scores,
    queries.language_id,
    queries.ngram_jaccard_join,
    queries.embedding_range_join,
    queries.merkle_trees,
    queries.pii_surrogates,
    queries.secret_ownership,
    queries.soft_membership_mix,
    queries.power_of_two_packing,
    queries.bounded_ring_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cupel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument(
            "--corpus", required=True, help="the folder that holds the Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"cupel {args.query.__name__}"
    )
    args.query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
