"""Schemes that decode each record into one tuple of declared, typed fields."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from shardtide.functions import strict_json
from shardtide.functions.columns import empty_as_null
from shardtide.functions.payloads import payload_text, strict_decimal, strict_timestamp
from shardtide.operators.user_code import call_per_record

ERROR = "error"


@dataclass(frozen=True)
class Scheme:
    """A record decoder and its output schema.

    Attributes:
        fields: The output fields, as a DDL string such as `"meter string, kwh double"`.
        decode: Adds those fields to a DataFrame of records, preserving its rows and columns.
        can_fail: Whether `decode` also adds `error`, the reason a record could not be decoded.
            A decoding error fails only that record.
    """

    fields: str
    decode: Callable[[DataFrame], DataFrame]
    can_fail: bool = False

    @property
    def schema(self) -> StructType:
        """The output schema, parsed from `fields`."""
        return StructType.fromDDL(self.fields)


def apply_scheme(records: DataFrame, scheme: Scheme) -> DataFrame:
    """Decode batch or streaming records. Raise `TypeError` on an output schema mismatch."""
    decoded = scheme.decode(records)
    expected_types = {
        field.name: field.dataType.simpleString() for field in scheme.schema
    }
    if scheme.can_fail:
        expected_types[ERROR] = "string"
    actual_types = {name: dict(decoded.dtypes).get(name) for name in expected_types}
    if actual_types != expected_types:
        raise TypeError(
            f"the scheme declares {expected_types} but produces {actual_types}"
        )
    return decoded


def filter_by_payload_format(
    records: DataFrame, streams: DataFrame, payload_format: str
) -> DataFrame:
    """Return the records of streams whose declared format is `payload_format`."""
    matching_streams = streams.filter(F.col("payload_format") == payload_format)
    return records.join(matching_streams, "stream_name", "left_semi")


# The partition key and the whole record as a struct.
KEYED_SCHEME = Scheme(
    "partition_key string,"
    " record struct<partition_key:string, sequence_number:string, record_data:binary>",
    lambda records: records.withColumn(
        "record", F.struct("partition_key", "sequence_number", "record_data")
    ),
)

# The record's fields as top-level columns.
FLAT_SCHEME = Scheme(
    "partition_key string, sequence_number string, record_data binary",
    lambda records: records,
)

# The payload as strict UTF-8. Invalid bytes produce a null `text` and do not fail the record.
TEXT_SCHEME = Scheme(
    "text string", lambda records: records.withColumn("text", payload_text())
)


def _with_text(records: DataFrame) -> DataFrame:
    return records.withColumn("_text", payload_text())


def _text_error(is_well_formed: Column, malformed_message: str) -> Column:
    return (
        F.when(F.col("record_data").isNull(), "no payload")
        .when(F.col("_text").isNull(), "not UTF-8")
        .when(~is_well_formed, malformed_message)
    )


def json_scheme(fields: str, paths: Mapping[str, str] | None = None) -> Scheme:
    """Build a scheme for payloads that contain exactly one standard JSON object.

    Each field is read from the JSON key of the same name, or from its dotted path in `paths`. A
    missing key or type mismatch sets only that field to null; values are never coerced. Fields
    can be strings, integers, other numbers and booleans.
    """

    def decode(records: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(fields)
        key_paths = {
            name: tuple((paths or {}).get(name, name).split("."))
            for name in schema.names
        }
        keys_by_parent: dict[tuple[str, ...], list[str]] = {}
        for path in key_paths.values():
            for depth, name in enumerate(path):
                keys_by_parent.setdefault(path[:depth], []).append(name)
        object_cols = {
            path: f"_object{index}" for index, path in enumerate(keys_by_parent)
        }

        def get_json_field(path: tuple[str, ...]) -> Column:
            return strict_json.get_field(F.col(object_cols[path[:-1]]), path[-1])

        parsed = strict_json.parse(F.col("_text"), keys_by_parent[()])
        df = _with_text(records).withColumn("_parsed", parsed)
        for path, names in keys_by_parent.items():
            if path:
                json_object = strict_json.parse_nested_object(
                    get_json_field(path), names
                )
            else:
                json_object = strict_json.get_object(F.col("_parsed"))
            df = df.withColumn(object_cols[path], json_object)
        values = {
            field.name: strict_json.cast_strict(
                get_json_field(key_paths[field.name]), field.dataType
            )
            for field in schema
        }
        error = _text_error(F.col(object_cols[()]).isNotNull(), "not one JSON object")
        return df.withColumns({**values, ERROR: error}).drop(
            "_text", "_parsed", *object_cols.values()
        )

    return Scheme(fields, decode, can_fail=True)


def _parse_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return empty_as_null(text)
    if isinstance(data_type, TimestampNTZType):
        return strict_timestamp(text)
    if isinstance(data_type, DecimalType):
        return strict_decimal(text, data_type.precision, data_type.scale)
    return text.try_cast(data_type)


def delimited_scheme(fields: str, delimiter: str = ",") -> Scheme:
    """Build a scheme for delimited text with exactly one value per field.

    Quotes and line breaks are treated as ordinary characters. An empty or unparseable value sets
    only that field to null.
    """

    def decode(records: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(fields)
        parts = F.col("_parts")
        values = {
            field.name: F.when(
                F.col(ERROR).isNull(), _parse_field(F.get(parts, index), field.dataType)
            )
            for index, field in enumerate(schema)
        }
        error = _text_error(F.size(parts) == len(schema), f"not {len(schema)} fields")
        return (
            _with_text(records)
            .withColumn(
                "_parts", F.split("_text", rf"\Q{delimiter}\E", len(schema) + 1)
            )
            .withColumn(ERROR, error)
            .withColumns(values)
            .drop("_text", "_parts")
        )

    return Scheme(fields, decode, can_fail=True)


def python_scheme(
    fields: str,
    decode: Callable[..., Sequence[Any]],
    input_cols: Sequence[str] = ("record_data",),
) -> Scheme:
    """Build a scheme for a custom format, where `decode` maps `input_cols` to the output fields.

    An exception in `decode` fails only the record being decoded.
    """
    return Scheme(
        fields,
        lambda records: call_per_record(
            records, decode, input_cols, StructType.fromDDL(fields), ERROR
        ),
        can_fail=True,
    )
