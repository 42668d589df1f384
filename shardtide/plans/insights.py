"""Load analysis and prediction jobs: key statistics, sketches, models and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardtide.operators import health, models, routing, sketches
from shardtide.operators.records import compute_key_skew
from shardtide.plans.common import Inputs, resolve_work_dir
from shardtide.schemas import CONSUMER_RECORD_KEY
from shardtide.scratch import materialize


def route_by_partition_key(
    spark: SparkSession, data_dir: str, workers: int = 2
) -> DataFrame:
    """Assign records to workers by partition key, and report each key's worker and load."""
    log = Inputs(spark, data_dir)["log_records"]
    return routing.compute_key_loads(routing.assign_workers(log, workers))


def shard_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's load and key skew. Splitting a shard cannot fix a single hot key."""
    return compute_key_skew(Inputs(spark, data_dir).record_keys())


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stream's distinct partition key count by hour, by day and overall."""
    return sketches.distinct_keys(Inputs(spark, data_dir)["log_records"])


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find, in one pass, the partition keys that have at least `share` of their stream's rows."""
    return sketches.find_hot_keys(Inputs(spark, data_dir)["log_records"], share)


def approx_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ack latency for each subscription, including retries."""
    return sketches.estimate_ack_latency(Inputs(spark, data_dir)["deliveries"])


def _split_train_test(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets, holding out sequence numbers that end in 0 or 1.

    Splitting on the sequence number prevents a record from leaking into both sets.
    """
    examples = materialize(
        models.build_training_examples(inputs["deliveries"], inputs["log_records"])
    )
    is_test = F.right("sequence_number", F.lit(1)).isin("0", "1")
    return examples.filter(~is_test), examples.filter(is_test)


def failure_risk_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save `failure_risk_model`, and score the held-out first attempts with it."""
    train_df, test_df = _split_train_test(Inputs(spark, data_dir))
    model = models.fit_failure_risk(train_df)
    model.save(f"{resolve_work_dir(spark, work_dir)}/failure_risk_model")
    return models.score_failure_risk(model, test_df).select(
        *CONSUMER_RECORD_KEY, "failed", "risk"
    )


def answer_time_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save `answer_time_model`, then predict test set first-attempt response times."""
    train_df, test_df = _split_train_test(Inputs(spark, data_dir))
    model = models.fit_response_time(train_df)
    model.save(f"{resolve_work_dir(spark, work_dir)}/answer_time_model")
    predictions = models.score_response_time(model, test_df)
    return predictions.select(*CONSUMER_RECORD_KEY, "answer_ms", "predicted_ms")


def shard_health_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Flag the hours in which a shard's traffic, failures or commits deviate from its baseline."""
    inputs = Inputs(spark, data_dir)
    activity = health.aggregate_hourly_activity(
        inputs["log_records"], inputs["deliveries"], inputs["checkpoint_commits"]
    )
    return health.detect_shard_anomalies(activity, inputs["fetch_status"], threshold)
