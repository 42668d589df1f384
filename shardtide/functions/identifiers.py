"""Expressions for shard ids (`shardId-000000000012`) and message ids (`shardId-12:4711`)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardtide.functions.columns import ColumnOrName, empty_as_null

MESSAGE_ID_SEPARATOR = ":"
_MISSING_SHARD_SORT_VALUE = 2**31


def shard_number(shard_id: ColumnOrName = "shard_id") -> Column:
    """Parse the id's second `-`-delimited field; null unless it is ASCII digits that fit an int."""
    field = F.split_part(shard_id, F.lit("-"), F.lit(2))
    return F.when(field.rlike(r"\A[0-9]+\z"), field.try_cast("int"))


def shard_sort_key(shard_id: ColumnOrName = "shard_id") -> Column:
    """Build a sort key that orders shards by number (nulls last), then by id."""
    number = F.coalesce(shard_number(shard_id), F.lit(_MISSING_SHARD_SORT_VALUE))
    return F.concat(F.lpad(number.cast("string"), 10, "0"), shard_id)


def message_id(
    shard_id: ColumnOrName = "shard_id",
    sequence_number: ColumnOrName = "sequence_number",
) -> Column:
    """Build the id used to acknowledge a record. It is stable across retries."""
    return F.concat(shard_id, F.lit(MESSAGE_ID_SEPARATOR), sequence_number)


def message_shard_id(message: ColumnOrName = "message_id") -> Column:
    """Extract the shard id from a message id; null if that field is missing or empty."""
    return empty_as_null(F.split_part(message, F.lit(MESSAGE_ID_SEPARATOR), F.lit(1)))


def message_sequence_number(message: ColumnOrName = "message_id") -> Column:
    """Extract the sequence number from a message id; null if that field is missing or empty."""
    return empty_as_null(F.split_part(message, F.lit(MESSAGE_ID_SEPARATOR), F.lit(2)))
