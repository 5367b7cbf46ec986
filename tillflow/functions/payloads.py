"""Strict parsing of JSON payloads."""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tillflow.functions.binding import bind_once
from tillflow.schemas import DOUBLE, TEXT, struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Field names for the envelope around a payload, randomized so that producers cannot spoof it.
_BODY_FIELD = f"body_{token_hex(6)}"
_SENTINEL_FIELD = f"end_{token_hex(6)}"

# JSON numbers cannot represent these doubles, so producers encode them as strings.
NON_FINITE = ("NaN", "Infinity", "-Infinity")


def parse_object(payload: Column, schema: StructType | MapType) -> Column:
    """Parse the payload, returning null unless it is exactly one JSON object matching ``schema``.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    payload is wrapped in an array whose second and last element must be a sentinel.
    """
    wrapped = concat(
        lit(f'{{"{_BODY_FIELD}":['), payload, lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    )
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema, StructField(_SENTINEL_FIELD, TEXT)])
        if is_struct
        else schema
    )

    def unwrap(parsed: Column) -> Column:
        body = get(parsed[_BODY_FIELD], 0)
        sentinel = get(parsed[_BODY_FIELD], 1)
        is_valid = (
            parsed["error"].isNull()
            & (size(parsed[_BODY_FIELD]) == 2)
            & sentinel[_SENTINEL_FIELD].isNotNull()
        )
        return when(is_valid, body.dropFields(_SENTINEL_FIELD) if is_struct else body)

    envelope_schema = struct(error=TEXT).add(_BODY_FIELD, ArrayType(element_type))
    return bind_once(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def is_absent(value: Column) -> Column:
    """Return whether a variant represents a missing field or a JSON null."""
    return value.isNull() | is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, else null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast(TEXT))


def get_string_at_path(payload: Column, path: Sequence[str]) -> Column:
    """Return the JSON string at a nested key path, or null if it is missing or not a string.

    Keys are case-sensitive. For duplicate keys, the last value is used.
    """
    key, *subpath = path

    def parse_field(data_type: DataType) -> Column:
        return from_json(payload, StructType().add(key, data_type))[key]

    # Non-string values parsed as text come back as raw JSON, so check the type via the variant.
    def resolve_value(text: Column) -> Column:
        is_string = bind_once(parse_field(VariantType()), as_string).eqNullSafe(text)
        if subpath:
            return when(
                text.startswith("{") & ~is_string, get_string_at_path(text, subpath)
            )
        return when(text.isNotNull() & is_string, text)

    return bind_once(parse_field(TEXT), resolve_value)


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast a variant to the given numeric type, or null if its JSON type is incompatible."""
    source_type = schema_of_variant(value)
    if data_type == DOUBLE:
        is_compatible = source_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") | as_string(
            value
        ).isin(*NON_FINITE)
    else:
        is_compatible = source_type == "BIGINT"
    return when(is_compatible, value.try_cast(data_type))
