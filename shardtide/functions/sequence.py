"""Expressions for sequence numbers: digit strings ordered as arbitrary-precision integers.

They overflow every numeric type, and lexicographic order is wrong ("10" before "9"), so every
comparison goes through `sequence_key`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardtide.functions.columns import ColumnOrName, as_column, is_true

# Maximum digits in a service-assigned sequence number and in a sort key, respectively.
MAX_RECORD_DIGITS = 129
MAX_KEY_DIGITS = 999


def is_sequence_number(
    text: ColumnOrName, max_digits: int | None = MAX_KEY_DIGITS
) -> Column:
    """Check that the text consists only of 1 to `max_digits` ASCII digits. Never returns null."""
    return is_true(as_column(text).rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"))


def sequence_key(number: ColumnOrName = "sequence_number") -> Column:
    """Build a string key that sorts numerically: the significant digits, prefixed by their count.

    The input must be null or a valid number; use `checked_sequence_key` for untrusted text.
    """
    digits = F.ltrim(number, F.lit("0"))
    return F.concat(F.lpad(F.octet_length(digits).cast("string"), 3, "0"), digits)


def checked_sequence_key(text: ColumnOrName = "sequence_number") -> Column:
    """Return the sort key for a valid sequence number, or null for invalid input."""
    return F.when(is_sequence_number(text), sequence_key(text))


def min_sequence_number(number: ColumnOrName = "sequence_number") -> Column:
    """Aggregate to the original string of the lowest non-null number (smallest string on ties)."""
    return F.min_by(number, F.concat(sequence_key(number), number))


def max_sequence_number(number: ColumnOrName = "sequence_number") -> Column:
    """Aggregate to the original string of the highest non-null number (largest string on ties)."""
    return F.max_by(number, F.concat(sequence_key(number), number))


def is_after(number: ColumnOrName, bound: ColumnOrName) -> Column:
    """Check whether `number` is strictly greater than `bound`. Always true for a null bound."""
    return as_column(bound).isNull() | (sequence_key(number) > sequence_key(bound))
