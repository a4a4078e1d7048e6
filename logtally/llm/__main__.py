"""Run a corpus operator on the tables in a data directory and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logtally.llm import queries
from logtally.session import build_session

_JOBS = (
    queries.quality_scores,
    queries.near_duplicate_classes,
    queries.deduplicated_passages,
    queries.document_token_counts,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.sharded_documents,
    queries.nearest_neighbours,
    queries.quantized_top_matches,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser("logtally.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "--data", required=True, help="folder with the <table>.parquet inputs"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if args.job is queries.sharded_documents:
        args.job(spark, args.data, args.output)
    else:
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
