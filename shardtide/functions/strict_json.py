"""Strict JSON parsing built on Spark's lenient parser.

`from_json` cannot distinguish `12` from `"12"`, so every string, including keys, is prefixed with
a marker before parsing. Each field can then be read as a string whose first character identifies
its JSON type.

`from_json` also ignores trailing content after the first value, so the input is wrapped in an
envelope that parses intact only if the input is exactly one value. The input cannot spoof the
envelope, because the envelope's keys have no marker.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING_MARKER = "s"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _build_object_schema(names: Iterable[str]) -> StructType:
    return StructType(
        [
            StructField(_STRING_MARKER + name, StringType())
            for name in dict.fromkeys(names)
        ]
    )


def parse(text: Column, names: Iterable[str]) -> Column:
    """Parse JSON text, keeping the fields in `names`. Store the result for use with `get_object`."""
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"envelope":{"content":'), marked, F.lit(',"end":{}}}'))
    schema = StructType().add(
        "envelope", MapType(StringType(), _build_object_schema(names))
    )
    return F.from_json(
        wrapped, schema.add("corrupt", StringType()), _STRICT_JSON_OPTIONS
    )


def get_object(parsed: Column) -> Column:
    """Extract the object from a `parse` result; null unless the input was one JSON object."""
    envelope = parsed["envelope"]
    is_valid = parsed["corrupt"].isNull() & (
        F.map_keys(envelope) == F.lit(["content", "end"])
    )
    return F.when(is_valid, envelope["content"])


def get_field(json_object: Column, name: str) -> Column:
    """Return the untyped value of the last field called `name`; null if missing or JSON null."""
    return json_object[_STRING_MARKER + name]


def parse_nested_object(value: Column, names: Iterable[str]) -> Column:
    """Parse a `get_field` value as an object with the fields in `names`; null for non-objects."""
    return F.when(
        value.startswith("{"), F.from_json(value, _build_object_schema(names))
    )


def cast_strict(value: Column, data_type: DataType) -> Column:
    """Cast a `get_field` value to `data_type`; null if its JSON type differs or it does not fit."""
    if isinstance(data_type, StringType):
        return F.when(
            value.startswith(_STRING_MARKER),
            F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
        )
    if isinstance(data_type, IntegralType):
        return F.when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        # The parser emits a quoted "Infinity" for numbers that overflow a double.
        return F.when(
            value.rlike(r'\A[-0-9"]'), F.btrim(value, F.lit('"')).try_cast(data_type)
        )
    if isinstance(data_type, BooleanType):
        return F.when(value.isin("true", "false"), value == "true")
    raise ValueError(f"a JSON member cannot be read as {data_type.simpleString()}")
