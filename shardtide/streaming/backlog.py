"""Prevent checkpoints from advancing past records that have landed but are still unread.

Files are streamed in write order, which may differ from the sequence order of their records. The
highest processed sequence number is therefore not always a safe checkpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.sequence import (
    max_sequence_number,
    is_after,
    min_sequence_number,
)
from shardtide.schemas import SHARD_KEY
from shardtide.scratch import new_intermediate_path, materialize
from shardtide.sources.tables import read_table, read_table_or_empty, stream_table

SOURCE_FILE = "source_file"

_MIN_SEQUENCE_SCHEMA = (
    f"{SOURCE_FILE} string, stream_name string, shard_id string, sequence_number string"
)


@dataclass(frozen=True)
class Source:
    """A Parquet file source for a consumer.

    Attributes:
        path: A file, directory or glob pattern.
        table: The key of the files' schema in `schemas.TABLE_SCHEMAS`.
        to_records: Converts the input rows to records, preserving `source_file`.
    """

    path: str
    table: str = "log_records"
    to_records: Callable[[DataFrame], DataFrame] = lambda df: df

    def stream(self, spark: SparkSession, max_batch_bytes: int) -> DataFrame:
        """Stream records from existing and newly arriving files."""
        return self._records(
            stream_table(spark, self.table, self.path, max_batch_bytes)
        )

    def landed(self, spark: SparkSession) -> tuple[DataFrame, set[str]]:
        """Return the landed records and their file paths. Requires at least one file."""
        df = read_table(spark, self.table, self.path)
        return self._records(df), {_get_uri_path(file) for file in df.inputFiles()}

    def landed_or_none(self, spark: SparkSession) -> DataFrame:
        """Return the landed records, with a blank `source_file`, or an empty DataFrame."""
        df = read_table_or_empty(spark, self.table, self.path)
        return self.to_records(df.withColumn(SOURCE_FILE, F.lit("")))

    def _records(self, df: DataFrame) -> DataFrame:
        return self.to_records(df.withColumn(SOURCE_FILE, F.col("_metadata.file_path")))


def _get_uri_path(uri: str) -> str:
    return urlsplit(uri).path


def get_source_files(df: DataFrame) -> set[str]:
    """Collect the distinct source files of `df`."""
    return {file for (file,) in df.select(SOURCE_FILE).distinct().collect()}


def get_file_boundary_records(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the min and max sequence number per shard and file, materialized in a single scan.

    The result covers the same files and ranges as `df`. `extra_cols` must be constant per shard.
    """
    group_cols = [*SHARD_KEY, *extra_cols, SOURCE_FILE]
    bounds = materialize(
        df.groupBy(*group_cols).agg(
            min_sequence_number().alias("low"), max_sequence_number().alias("high")
        )
    )
    return bounds.select(
        *group_cols, F.explode(F.array("low", "high")).alias("sequence_number")
    )


class Backlog:
    """Tracks the lowest pending sequence number per shard in each file a run has not read yet.

    A file's keys are scanned once, and only if it is queued for a later batch. Like the stream
    itself, this keeps the source's file names in memory.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark, self._source = spark, source
        self._folder = new_intermediate_path(spark)
        self._seen: set[str] = set()
        # Maps each stored table of minimum sequence numbers to its source files that are unread.
        self._unread: dict[str, set[str]] = {}

    def advance(
        self, batch: DataFrame, get_pending: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Remove a batch's files from the backlog and add the pending records of new files."""
        batch_files = get_source_files(batch)
        landed, landed_files = self._source.landed(self._spark)
        new_files = (
            landed_files - self._seen - {_get_uri_path(file) for file in batch_files}
        )
        if new_files:
            if self._seen:
                filenames = [file.rpartition("/")[2] for file in new_files]
                landed = landed.filter(
                    F.substring_index(SOURCE_FILE, "/", -1).isin(filenames)
                )
            else:
                landed = landed.filter(~F.col(SOURCE_FILE).isin(batch_files))
            path = f"{self._folder}/{len(self._seen)}"
            per_file = get_pending(landed).groupBy(SOURCE_FILE, *SHARD_KEY)
            per_file.agg(min_sequence_number().alias("sequence_number")).write.parquet(
                path
            )
            self._unread[path] = get_source_files(
                self._spark.read.schema(_MIN_SEQUENCE_SCHEMA).parquet(path)
            )
        self._seen |= landed_files
        self._unread = {
            path: files - batch_files
            for path, files in self._unread.items()
            if files - batch_files
        }

    def below(self, df: DataFrame, sequence_col: str) -> DataFrame:
        """Return the rows whose `sequence_col` precedes all unread records in their shard."""
        if not self._unread:
            return df
        joined_paths = "\n".join(set().union(*self._unread.values()))
        unread_files = self._spark.range(1).select(
            F.explode(F.split(F.lit(joined_paths), "\n"))
        )
        barriers = (
            self._spark.read.schema(_MIN_SEQUENCE_SCHEMA)
            .parquet(*self._unread)
            .join(unread_files.toDF(SOURCE_FILE), SOURCE_FILE, "left_semi")
            .groupBy(*SHARD_KEY)
            .agg(min_sequence_number().alias("barrier"))
        )
        is_below = F.col("barrier").isNull() | is_after("barrier", sequence_col)
        return df.join(barriers, SHARD_KEY, "left").filter(is_below).drop("barrier")
