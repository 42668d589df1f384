"""Apply a user's Python function to each record, so that an exception fails only that record."""

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from shardtide.scratch import ship_package


class RecordRejectedError(Exception):
    """Raised by user code to fail a record, storing the message verbatim as its error."""


def describe_error(error: Exception) -> str:
    """Format an exception for storage in the error column."""
    text = (
        str(error)
        if isinstance(error, RecordRejectedError)
        else f"{type(error).__name__}: {error}"
    )
    return text.encode(errors="replace").decode()


def call_per_record(
    df: DataFrame,
    func: Callable[..., Sequence[Any] | None],
    input_cols: Sequence[str],
    output_schema: StructType,
    error_col: str,
) -> DataFrame:
    """Call `func` on each row's `input_cols`, adding the `output_schema` fields and `error_col`.

    If `func` raises or returns values that do not match `output_schema`, the fields are null and
    `error_col` holds the reason. Rows that already have an error keep it and are skipped. Only the
    input columns and any existing error leave the JVM, in Arrow batches.
    """
    ship_package(df.sparkSession)
    return_type = StructType(
        [*output_schema.toNullable(), StructField(error_col, StringType())]
    )
    arrow_type = to_arrow_type(return_type)
    null_fields = (None,) * len(output_schema)

    def process_row(upstream_error: str | None, *values: Any) -> tuple:
        if upstream_error is not None:
            return (*null_fields, upstream_error)
        try:
            output = func(*values)
            return (*output, None) if null_fields else (None,)
        except Exception as error:
            return (*null_fields, describe_error(error))

    def validate_result(result: tuple) -> tuple:
        try:
            pa.array([result], arrow_type)
            return result
        except (TypeError, ValueError, OverflowError) as error:
            return (*null_fields, describe_error(error))

    def process_batch(batch: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in batch.flatten())
        results = [process_row(*values) for values in zip(*columns)]
        try:
            return pa.array(results, arrow_type)
        except (TypeError, ValueError, OverflowError):
            return pa.array([validate_result(result) for result in results], arrow_type)

    # Spark may repeat or reorder a deterministic UDF, but user code can have side effects.
    batch_udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    existing_error = (
        F.col(error_col) if error_col in df.columns else F.lit(None).cast("string")
    )
    processed = df.withColumn(
        "_outcome", batch_udf(F.struct(existing_error.alias("_error"), *input_cols))
    )
    output_cols = {name: F.col("_outcome")[name] for name in return_type.names}
    return processed.withColumns(output_cols).drop("_outcome")
