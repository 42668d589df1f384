"""Command-line interface for listing jobs, running a job, and tailing or consuming a log."""

import argparse
import inspect
import pkgutil
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from shardtide.operators.processing import Processor
from shardtide.operators.schemes import (
    FLAT_SCHEME,
    KEYED_SCHEME,
    TEXT_SCHEME,
    Scheme,
    apply_scheme,
)
from shardtide.options import ConsumerOptions
from shardtide.plans.catalog import Job, jobs
from shardtide.scratch import scratch_scope
from shardtide.sources.tables import stream_table
from shardtide.streaming.consumer import Consumer
from shardtide.streaming.queries import (
    AVAILABLE_NOW,
    processing_time_trigger,
    write_to_sink,
)

_SCHEMES = {"keyed": KEYED_SCHEME, "flat": FLAT_SCHEME, "text": TEXT_SCHEME}
_USER_OBJECTS = ("scheme", "processor", "service")
_TAIL_INTERVAL_MS = 1000
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Cluster settings come from `spark-submit`."""
    args = vars(_build_parser().parse_args(argv))
    args.pop("command")(**args)


def _create_spark_session(name: str) -> SparkSession:
    return (
        SparkSession.builder.appName(f"shardtide {name}")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def _run_job(job: Job, data: str, result: str | None, **parameters: object) -> None:
    spark = _create_spark_session(job.__name__)
    with scratch_scope(spark):
        result_df = job(spark, data, **parameters)
        if result:
            result_df.write.parquet(result)
        else:
            result_df.show(truncate=40)


def _run_consumer(
    name: str,
    source: str,
    output: str,
    state: str,
    scheme: Scheme,
    processor: Processor | None,
    drain: bool,
    **options: object,
) -> None:
    config = ConsumerOptions(**options)
    consumer = Consumer(
        _create_spark_session(name), name, output, state, config, scheme, processor
    )
    consumer.start_on_log(source, drain=drain).awaitTermination()


def _print_log(source: str, state: str, drain: bool) -> None:
    lines_df = apply_scheme(
        stream_table(_create_spark_session("tail"), "log_records", source), TEXT_SCHEME
    )
    preview_df = lines_df.select("partition_key", "sequence_number", "text")
    trigger = AVAILABLE_NOW if drain else processing_time_trigger(_TAIL_INTERVAL_MS)
    write_to_sink(
        preview_df, "console", None, state, trigger, truncate="false"
    ).awaitTermination()


def _user_object(name: str) -> object:
    """Resolve a built-in scheme name or a `package.module:name` reference to a user object."""
    return _SCHEMES.get(name) or pkgutil.resolve_name(name)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a `--name` option for a parameter, unless its type cannot be parsed from a string."""
    if name == "work_dir":
        kwargs = {"required": True, "help": "folder for the job's output and state"}
    elif name in _USER_OBJECTS:
        kwargs = {"type": _user_object, "metavar": "MODULE:NAME"}
    else:
        kwargs = _ARGPARSE_OPTIONS_BY_TYPE.get(annotation)
    if kwargs is not None:
        parser.add_argument(f"--{name.replace('_', '-')}", default=default, **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shardtide")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--source", required=True, help="file, folder or pattern of the log"
    )
    stream_parser.add_argument(
        "--state", required=True, help="folder in which progress is kept"
    )
    stream_parser.add_argument(
        "--drain", action="store_true", help="stop at the end of the log"
    )

    tail = subparsers.add_parser(
        "tail", parents=[stream_parser], help="Preview each batch as text."
    )
    tail.set_defaults(command=_print_log)

    consume = subparsers.add_parser(
        "consume", parents=[stream_parser], help="Run a consumer on a log."
    )
    consume.set_defaults(command=_run_consumer)
    consume.add_argument("--name", required=True, help="the consumer's name")
    consume.add_argument(
        "--output", required=True, help="this consumer's output folder"
    )
    _add_option(consume, "scheme", Scheme, KEYED_SCHEME)
    _add_option(consume, "processor", Processor, None)
    for option in fields(ConsumerOptions):
        _add_option(consume, option.name, option.type, option.default)

    for name, job in jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(command=_run_job, job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result", help="new folder for the result; else it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(
                job_parser, parameter.name, parameter.annotation, parameter.default
            )
    return parser
