"""Models that predict a record's failure risk and response time before it is dispatched.

Both models are linear, trained with Spark ML, and use only consumer and record features.
"""

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardtide.functions.payloads import payload_bytes, payload_text
from shardtide.functions.times import elapsed_ms
from shardtide.operators.deliveries import (
    SLICE,
    group_across_epochs,
    get_first_responses,
)
from shardtide.operators.records import distinct_records
from shardtide.operators.skew import estimate_task_count
from shardtide.schemas import RECORD_KEY
from shardtide.scratch import materialize

# Cardinality is bounded by the number of subscriptions and payload shapes.
_CATEGORICAL_FEATURES = ["consumer_name", "subscription", "stream_shape"]
_NUMERIC_FEATURES = ["log_size", "log_size_above_typical", "is_tiny"]
_TINY_PAYLOAD_BYTES = 10
_TYPICAL_PAYLOAD_BYTES = 64
_UNKNOWN = "?"
# Prior labels, added as pseudo-observations that each have a tenth of an example's weight.
_PRIOR_WEIGHT = 0.1
_PRIOR_FAILED = [0.0, 1.0]
_PRIOR_LOG_MS = [math.log1p(100), math.log1p(10_000)]


def extract_payload_features(records: DataFrame) -> DataFrame:
    """Replace each payload with the features `payload_bytes` and `payload_shape`."""
    size, text = payload_bytes(), payload_text()
    shape = (
        F.when(size == 0, "empty")
        .when(text.isNull(), "binary")
        .when(text.rlike(r"(?s)\A\s*+\{.*\}\s*+\z"), "object")
        .otherwise("text")
    )
    return records.withColumns({"payload_bytes": size, "payload_shape": shape}).drop(
        "record_data"
    )


def build_training_examples(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Build an example from each consumer's first attempt at a record, if it got a response.

    Examples have the labels `failed` and `answer_ms`, plus the columns from
    `extract_payload_features`.
    """
    first_attempts = (
        group_across_epochs(get_first_responses(deliveries))
        .agg(
            F.min_by("failed", "epoch").alias("failed"),
            F.min_by(elapsed_ms("emitted_ts", "answered_ts"), "epoch").alias(
                "answer_ms"
            ),
        )
        .filter(F.col("failed").isNotNull())
        .drop(SLICE)
    )
    features = extract_payload_features(records.select(*RECORD_KEY, "record_data"))
    num_tasks = estimate_task_count(deliveries, records)
    deduplicated = distinct_records(features.repartition(num_tasks, *RECORD_KEY))
    return first_attempts.repartition(num_tasks, *RECORD_KEY).join(
        deduplicated, RECORD_KEY
    )


def _build_feature_columns() -> dict[str, Column]:
    size = F.col("payload_bytes")
    return {
        "consumer_name": F.concat(F.lit("/"), "consumer"),
        "subscription": F.concat_ws("/", "consumer", "stream_name"),
        "stream_shape": F.concat_ws("/", "stream_name", "payload_shape"),
        "log_size": F.log1p(size),
        "log_size_above_typical": F.log(
            F.greatest(size / _TYPICAL_PAYLOAD_BYTES, F.lit(1))
        ),
        "is_tiny": (size < _TINY_PAYLOAD_BYTES).cast("double"),
    }


def _fit(
    examples: DataFrame, label: Column, prior_labels: list[float], family: str
) -> PipelineModel:
    """Fit a generalized linear model of `label`.

    Examples with identical features are aggregated into one weighted row with their mean label,
    which speeds up each iteration without changing the fit. The prior keeps the fit well defined
    when there are no examples or all have the same label.
    """
    feature_cols = _build_feature_columns()
    weighted_examples = (
        examples.withColumns(feature_cols)
        .groupBy(*feature_cols)
        .agg(F.avg(label).alias("label"), F.count("*").cast("double").alias("weight"))
    )
    prior_examples = examples.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(_UNKNOWN).alias(name) for name in _CATEGORICAL_FEATURES),
        *(F.lit(0.0).alias(name) for name in _NUMERIC_FEATURES),
        F.explode(F.lit(prior_labels)).alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    return _pipeline(family).fit(
        materialize(weighted_examples.unionByName(prior_examples))
    )


def _pipeline(family: str) -> Estimator:
    index_cols = [f"{name}_index" for name in _CATEGORICAL_FEATURES]
    one_hot_cols = [f"{name}_flags" for name in _CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=_CATEGORICAL_FEATURES,
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *_NUMERIC_FEATURES], outputCol="features"
            ),
            GeneralizedLinearRegression(
                family=family, weightCol="weight", regParam=1e-3, tol=1e-3
            ),
        ]
    )


def _predict(
    model: PipelineModel, df: DataFrame, output_col: str, prediction: Column
) -> DataFrame:
    return model.transform(df.withColumns(_build_feature_columns())).select(
        *df.columns, prediction.alias(output_col)
    )


def fit_failure_risk(examples: DataFrame) -> PipelineModel:
    """Fit a failure probability model on the output of `build_training_examples`."""
    return _fit(examples, F.col("failed").cast("double"), _PRIOR_FAILED, "binomial")


def score_failure_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `risk`, the failure probability, to rows with payload features and a `consumer`."""
    return _predict(model, features, "risk", F.col("prediction"))


def fit_response_time(examples: DataFrame) -> PipelineModel:
    """Fit a log-scale response time model on the output of `build_training_examples`."""
    return _fit(examples, F.log1p("answer_ms"), _PRIOR_LOG_MS, "gaussian")


def score_response_time(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `predicted_ms` (typical response time) to rows with payload features and a `consumer`."""
    return _predict(
        model, features, "predicted_ms", F.greatest(F.expm1("prediction"), F.lit(0.0))
    )
