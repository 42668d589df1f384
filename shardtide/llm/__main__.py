"""Command-line interface for the corpus jobs: `python -m shardtide.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shardtide.llm import queries
from shardtide.scratch import scratch_scope

JOBS = (
    queries.quality_rules,
    queries.exact_dedup,
    queries.minhash_dedup,
    queries.substring_dedup,
    queries.fuzzy_line_dedup,
    queries.secret_scan,
    queries.source_mix,
    queries.token_counts,
    queries.byte_bpe_round_trip,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result. Cluster settings come from `spark-submit`."""
    parser = argparse.ArgumentParser(prog="shardtide.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(job.__name__, help=summary)
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"shardtide {args.job.__name__}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    with scratch_scope(spark):
        args.job(spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
