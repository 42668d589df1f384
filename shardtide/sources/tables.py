"""Batch and streaming Parquet readers that apply the library's declared table schemas."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shardtide.filesystem import is_file, matching_paths
from shardtide.schemas import KEYED_LOG_SCHEMA, TABLE_SCHEMAS

BATCH_BYTES_SETTING = "spark.shardtide.batchBytesPerTask"
BATCH_BYTES_PER_TASK = 64 * 2**20

Schema = StructType | str


def to_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string into a `StructType`, or return a `StructType` unchanged."""
    return StructType(list(_fields(schema))) if isinstance(schema, str) else schema


@cache
def _fields(ddl: str) -> tuple[StructField, ...]:
    return tuple(StructType.fromDDL(ddl))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    row = F.lit(None).cast(to_struct_type(schema).toNullable())
    return spark.range(0).select(row.alias("row")).select("row.*").limit(0)


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a file, directory or glob pattern with the table's schema from `TABLE_SCHEMAS`."""
    schema = to_struct_type(TABLE_SCHEMAS[table])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_keyed_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed log with its stored `seq_key`, which is null for files without that column."""
    schema = to_struct_type(KEYED_LOG_SCHEMA)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table_or_empty(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the path matches nothing."""
    if not matching_paths(spark, path):
        return create_empty_df(spark, TABLE_SCHEMAS[table])
    return read_table(spark, table, path)


def default_batch_bytes(spark: SparkSession, num_tasks: int | None = None) -> int:
    """Return the micro-batch input limit in bytes for `num_tasks` (default: one per core)."""
    bytes_per_task = int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES_PER_TASK)))
    return bytes_per_task * (num_tasks or spark.sparkContext.defaultParallelism)


def stream_table(
    spark: SparkSession, table: str, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Like `read_table`, but stream existing and newly arriving files.

    A micro-batch reads whole files up to `max_batch_bytes`, and always at least one.
    """
    if is_file(spark, path):
        # The file stream source needs a directory or a glob, so express a single file as a glob.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    max_bytes = max_batch_bytes or default_batch_bytes(spark)
    schema = to_struct_type(TABLE_SCHEMAS[table])
    # By default Spark would silently skip a file that is moved in with a week-old timestamp.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
    )
    return reader.parquet(path).select(*schema.names)


class Tables:
    """Reads tables stored under one root, each as a file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self._spark = spark
        self._folder = root_dir

    def path(self, table: str) -> str:
        """Return the table's path."""
        return f"{self._folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self._spark, table, self.path(table))

    def or_empty(self, table: str) -> DataFrame:
        """Read the table, treating a missing one as empty. An unreadable one is still an error."""
        return read_table_or_empty(self._spark, table, self.path(table))

    def stream(self, table: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream."""
        return stream_table(self._spark, table, self.path(table), max_batch_bytes)
