"""Append-only Parquet tables, published atomically in numbered batches.

Each batch is written to a hidden staging directory and then renamed to `batch=<number>`, with one
`table=<name>` subdirectory per table. Published data is never overwritten or deleted, so a crash,
a replayed micro-batch or a concurrent writer cannot corrupt it. The file system must support
atomic directory renames, as HDFS and object stores with a hierarchical namespace do.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shardtide.filesystem import (
    exists,
    create_directory,
    matching_paths,
    private_folder,
    read_small_file,
    rename_no_overwrite,
    write_new_file,
)
from shardtide.sources.tables import Schema, to_struct_type, create_empty_df

BATCH = "batch"
DELETED = "is_deleted"


class PendingBatch:
    """A staged batch that has not been published yet."""

    def __init__(self, spark: SparkSession, number: int, staging_dir: str) -> None:
        self.number = number
        self.folder = f"{staging_dir}/{BATCH}"
        self.is_abandoned = False
        self._spark = spark
        self._sorted = f"{staging_dir}/sorted"
        self._kept: Sequence[str] = ()
        create_directory(spark, self.folder)

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage a table and read it back. The result is only valid until the batch is published."""
        path = f"{self.folder}/table={table}"
        df.write.partitionBy(*partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def sort_into(
        self, table_col: Column, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Route rows to tables by `table_col` in a single pass, and return all rows routed so far.

        Only the tables passed to `keep` are published with the batch.
        """
        routed = df.withColumn("table", table_col)
        routed.write.mode("append").partitionBy("table", *partition_by).parquet(
            self._sorted
        )
        return (
            self._spark.read.schema(routed.schema)
            .parquet(self._sorted)
            .select(*df.columns)
        )

    def keep(self, *tables: str) -> None:
        """Select which `sort_into` tables to publish, even if they are empty."""
        self._kept = tables

    def write_note(self, name: str, metadata: object) -> None:
        """Attach a small JSON-serializable metadata value to the batch."""
        write_new_file(
            self._spark, f"{self.folder}/_{name}.json", json.dumps(metadata).encode()
        )

    def abandon(self) -> None:
        """Abort the batch so that it is not published."""
        self.is_abandoned = True

    def _move_to(self, target_dir: str) -> None:
        for table in self._kept:
            create_directory(self._spark, f"{self._sorted}/table={table}")
            rename_no_overwrite(
                self._spark,
                f"{self._sorted}/table={table}",
                f"{self.folder}/table={table}",
            )
        rename_no_overwrite(self._spark, self.folder, target_dir)


class Journal:
    """A directory of numbered batches. A missing directory is treated as an empty journal."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen: int | None = None

    def pattern(self, table: str) -> str:
        """Return a glob pattern matching `table` in all current and future batches."""
        return f"{self.path}/{BATCH}=*/table={table}"

    def batches(self, table: str | None = None) -> list[int]:
        """List published batch numbers in ascending order, optionally only those with `table`."""
        pattern = self.pattern(table) if table else f"{self.path}/{BATCH}=*"
        paths = matching_paths(self.spark, pattern)
        return sorted(int(re.findall(rf"/{BATCH}=(-?\d+)", path)[-1]) for path in paths)

    def has(self, number: int, table: str | None = None) -> bool:
        """Return whether batch `number` is published and, if `table` is given, contains it."""
        batch_dir = f"{self.path}/{BATCH}={number}"
        return exists(self.spark, f"{batch_dir}/table={table}" if table else batch_dir)

    def last_number(self) -> int | None:
        """Return the highest batch number, or None if the journal is empty.

        The result of the first non-empty directory listing is cached. Later batches are probed
        sequentially, so other writers must not skip batch numbers.
        """
        if self._last_seen is None:
            self._last_seen = max(self.batches(), default=None)
        while self._last_seen is not None and self.has(self._last_seen + 1):
            self._last_seen += 1
        return self._last_seen

    def next_number(self) -> int:
        """Return the next batch number, starting at 1 for an empty journal."""
        return (self.last_number() or 0) + 1

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[PendingBatch]:
        """Stage a batch, the next one by default, and publish it if the block exits normally.

        Raises `FileExistsError` if a batch with that number already exists at publish time.
        """
        with private_folder(self.spark, self.path, "_draft") as staging_dir:
            batch = PendingBatch(
                self.spark,
                self.next_number() if number is None else number,
                staging_dir,
            )
            yield batch
            if not batch.is_abandoned:
                batch._move_to(f"{self.path}/{BATCH}={batch.number}")
                if self._last_seen is not None:
                    self._last_seen = max(self._last_seen, batch.number)

    def mark(self, number: int | None = None) -> int:
        """Publish an empty batch as a durable counter or flag, and return its number."""
        with self.publish(number) as batch:
            return batch.number

    def read(
        self, table: str, schema: Schema, batches: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table from the given batches (all by default), including a `batch` column."""
        schema = StructType([*to_struct_type(schema), StructField(BATCH, LongType())])
        batch_numbers = self.batches(table) if batches is None else batches
        if not batch_numbers:
            return create_empty_df(self.spark, schema)
        paths = [
            f"{self.path}/{BATCH}={number}/table={table}" for number in batch_numbers
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def read_batch(self, table: str, schema: Schema, number: int | None) -> DataFrame:
        """Read a table from one batch. Returns an empty DataFrame if `number` is None."""
        return self.read(table, schema, [] if number is None else [number]).drop(BATCH)

    def read_note(self, name: str, number: int) -> Any:
        """Read the batch metadata written by `write_note`."""
        return json.loads(
            read_small_file(self.spark, f"{self.path}/{BATCH}={number}/_{name}.json")
        )


class UpsertTable:
    """A merge-on-read table with one row per key, stored as a journal of changes.

    Updates write only the changed rows. A full snapshot is also written every `snapshot_every`
    updates, which bounds the number of batches a read has to merge. For each key, the row with
    the highest `version` takes precedence, by default the most recently written one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        version: str = BATCH,
        snapshot_every: int = 32,
    ) -> None:
        self.key = list(key)
        self._schema = StructType(
            [*to_struct_type(schema), StructField(DELETED, BooleanType())]
        )
        self._version = version
        self._snapshot_every = snapshot_every
        self._changes = Journal(spark, path)
        self._snapshots = Journal(spark, f"{path}/_snapshots")

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return self.last_number() is None

    def last_number(self) -> int | None:
        """Return the batch number of the latest change, or None if there are no changes."""
        return self._changes.last_number()

    def history(self) -> DataFrame:
        """Return the full change history, including the `batch` and `is_deleted` columns."""
        return self._changes.read("rows", self._schema)

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row per key, optionally filtered to the (partial) keys in `among`."""
        return self.as_of(self.last_number(), among)

    def as_of(self, number: int | None, among: DataFrame | None = None) -> DataFrame:
        """Return the result of `current` as of batch `number`, inclusive."""
        snapshot_number, change_batches = self._since_snapshot(number)
        df = self._changes.read("rows", self._schema, change_batches)
        if snapshot_number is not None:
            df = df.union(self._snapshots.read("rows", self._schema, [snapshot_number]))
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        has_one_version = (
            self._version == BATCH
            and snapshot_number is None
            and len(change_batches) <= 1
        )
        if not has_one_version:
            value_struct = F.struct(
                *(name for name in self._schema.names if name not in self.key)
            )
            latest_values = F.max_by(value_struct, self._version).alias("newest")
            df = df.groupBy(*self.key).agg(latest_values).select(*self.key, "newest.*")
        return df.filter(~F.col(DELETED)).select(*self._schema.names).drop(DELETED)

    def update(
        self, compute_changes: Callable[[DataFrame, int], DataFrame]
    ) -> int | None:
        """Call `compute_changes` with the current rows and next batch number, and write the result.

        A row with `is_deleted` set to true deletes its key. On a concurrent write conflict, the
        changes are recomputed. Returns the batch number, or None if there were no changes.
        """
        while True:
            number = self._changes.next_number()
            with suppress(FileExistsError):
                return self.write(compute_changes(self.current(), number), number)

    def upsert(self, df: DataFrame) -> int | None:
        """Insert or replace rows without reading the table. Keys in `df` must be unique."""
        while True:
            with suppress(FileExistsError):
                return self.write(df, self._changes.next_number())

    def write(self, changes: DataFrame, number: int) -> int | None:
        """Write changes as batch `number`. After the first batch, numbers must be consecutive."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        with self._changes.publish(number) as batch:
            if batch.write("rows", changes.to(self._schema.toNullable())).isEmpty():
                batch.abandon()
                return None
        if len(self._since_snapshot(number)[1]) >= self._snapshot_every:
            with suppress(FileExistsError), self._snapshots.publish(number) as batch:
                batch.write(
                    "rows", self.as_of(number).withColumn(DELETED, F.lit(False))
                )
        return number

    def _since_snapshot(self, number: int | None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot number as of batch `number`, if any, and the batches since."""
        change_batches = []
        while number is not None and not self._snapshots.has(number):
            if not self._changes.has(number):
                return None, change_batches
            change_batches.append(number)
            number -= 1
        return number, change_batches
