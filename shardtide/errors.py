"""Errors raised when a job's input fails validation."""

from pyspark.sql import DataFrame


class DataError(ValueError):
    """Raised when the input violates a constraint that the caller asked to enforce."""


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise a `DataError` with a sample row if `violations_df` is not empty."""
    sample_row = violations_df.first()
    if sample_row is not None:
        raise DataError(f"{message}: {sample_row.asDict()}")
