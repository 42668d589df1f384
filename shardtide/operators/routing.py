"""Route records with the same partition key to the same worker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardtide.operators.records import distinct_records, with_payload_sizes
from shardtide.options import require_at_least


def assign_workers(records: DataFrame, num_workers: int) -> DataFrame:
    """Add a 0-based `worker` index by hashing the partition key, without a shuffle.

    The index matches the partition that `repartition_by_key` assigns to the record.
    """
    require_at_least("workers", num_workers, 1)
    return records.withColumn(
        "worker", F.pmod(F.hash("partition_key"), F.lit(num_workers))
    )


def repartition_by_key(records: DataFrame, num_workers: int | None = None) -> DataFrame:
    """Hash-partition records by partition key into `num_workers` partitions.

    Hot keys are never split across partitions, so this is intended for size-limited batches.
    """
    if num_workers is None:
        return records.repartition("partition_key")
    require_at_least("workers", num_workers, 1)
    return records.repartition(num_workers, "partition_key")


def compute_key_loads(routed_records: DataFrame) -> DataFrame:
    """Compute the load and assigned worker per stream and key from `assign_workers` output."""
    return (
        distinct_records(with_payload_sizes(routed_records))
        .groupBy("stream_name", "partition_key", "worker")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("shard_id").alias("shards"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .groupBy("stream_name", "partition_key")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("records", "shards", "payload_bytes")
            ),
            F.count("*").cast("int").alias("workers"),
            F.min("worker").alias("worker"),
        )
    )
