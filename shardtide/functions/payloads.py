"""Size and encoding expressions for record payloads, and strict parsers for payload fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardtide.functions.columns import ColumnOrName, as_column

_ISO_SECONDS = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def payload_bytes(payload: ColumnOrName = "record_data") -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length(payload), F.lit(0))


def payload_text(payload: ColumnOrName = "record_data") -> Column:
    """Decode the payload as strict UTF-8; null if it contains invalid bytes."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def payload_hex(payload: ColumnOrName = "record_data") -> Column:
    """Encode the payload as uppercase hex in a column named `data_hex`."""
    return F.hex(payload).alias("data_hex")


def payload_base64(payload: ColumnOrName = "record_data") -> Column:
    """Encode the payload as padded base64, removing the line breaks Spark adds to long values."""
    return F.replace(F.base64(payload), F.lit("\r\n"), F.lit(""))


def strict_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly like `2024-03-04T09:05:00`; null if invalid."""
    return F.when(text.rlike(_ISO_SECONDS), text.try_cast("timestamp_ntz"))


def strict_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal in plain notation; null if it is malformed or the cast would lose digits."""
    fraction = rf"(\.[0-9]{{1,{scale}}})?" if scale else ""
    pattern = rf"\A-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}\z"
    return F.when(text.rlike(pattern), text.try_cast(f"decimal({precision},{scale})"))
