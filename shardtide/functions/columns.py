"""General-purpose helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, passing an existing `Column` through unchanged."""
    return F.col(column) if isinstance(column, str) else column


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))
