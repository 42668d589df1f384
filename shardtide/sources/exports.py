"""Log exports for downstream tools and consumers. Existing directories are never overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.functions.payloads import payload_base64
from shardtide.operators.records import distinct_records
from shardtide.operators.shards import assign_buckets
from shardtide.schemas import RECORD_KEY, TABLE_SCHEMAS
from shardtide.sources.journal import Journal

JSON_LINE_SCHEMA = (
    "stream_name string, shard_id string, sequence_number string, partition_key string,"
    " data_base64 string, arrival_ts timestamp_ntz"
)
# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
UNLISTED_BUCKET = "unlisted"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Append `df` as a new batch of the report at `<output_dir>/reports/<name>`."""
    with Journal(df.sparkSession, f"{output_dir}/reports/{name}").publish() as batch:
        batch.write(name, df)


def to_json_lines(records: DataFrame) -> DataFrame:
    """Project batch or streaming records onto the columns of `JSON_LINE_SCHEMA`."""
    return records.select(
        *RECORD_KEY,
        "partition_key",
        payload_base64().alias("data_base64"),
        "arrival_ts",
    )


def write_json_lines(records: DataFrame, path: str) -> None:
    """Deduplicate records and write them as JSON Lines with base64-encoded payloads."""
    to_json_lines(distinct_records(records)).write.options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_json_lines`, failing on malformed lines."""
    return (
        spark.read.schema(JSON_LINE_SCHEMA)
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )


def write_buckets(
    records: DataFrame, listing: DataFrame, path: str, buckets: int
) -> None:
    """Write the log in `buckets` partitions (`bucket=0`, `bucket=1`, ...) without splitting shards.

    Records from shards missing from `listing` are written to `bucket=unlisted`.
    """
    bucket_col = F.coalesce(F.col("bucket").cast("string"), F.lit(UNLISTED_BUCKET))
    bucketed = assign_buckets(records, listing, buckets).withColumn(
        "bucket", bucket_col
    )
    bucketed.write.partitionBy("bucket").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_buckets`. `bucket` is null for records from unlisted shards."""
    df = spark.read.schema(f"{TABLE_SCHEMAS['log_records']}, bucket string").parquet(
        path
    )
    return df.withColumn("bucket", F.col("bucket").try_cast("int"))
