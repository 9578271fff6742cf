"""Strict parsing and canonical serialization of JSON message payloads."""

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# Random field name that producers cannot predict.
_END_SENTINEL = uuid.uuid4().hex

# Matches the start of the string `from_json` produces for a value that is neither a string nor a plain integer.
_COERCED_VALUE_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|0|-?\d+\.\d+(?:E-?\d+)?|"?-?Infinity"?)\z)'
)

# Captures everything before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'


def parse_json_object(payload: Column, schema: StructType | MapType) -> Column:
    """Parse a payload into a struct or map, returning null unless it is exactly one JSON object.

    A type mismatch nulls only the affected field. `from_json` ignores content after the first value,
    so the payload is parsed as the first element of a two-element array. The array and its second
    element use a sentinel key to detect payloads that close the array early or inject elements.
    `from_json` also recovers from some syntax errors as it does from type mismatches, so payloads
    flagged as corrupt get a separate syntax check.
    """
    element_schema = (
        StructType([*schema]).add(_END_SENTINEL, BooleanType())
        if isinstance(schema, StructType)
        else schema
    )
    envelope = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['),
        payload,
        F.lit(f',{{"{_END_SENTINEL}":true}}]}}'),
    )
    envelope_schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(element_schema))
        .add(f"flawed_{_END_SENTINEL}", StringType())
    )
    parsed = F.from_json(
        envelope,
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": envelope_schema.names[1]},
    )

    def is_well_formed(candidate: Column) -> Column:
        elements, corrupt_record = (candidate[name] for name in envelope_schema.names)
        is_intact = (F.array_size(elements) == 2) & F.get(elements, 1)[
            _END_SENTINEL
        ].isNotNull()
        return is_intact & (
            corrupt_record.isNull() | F.json_object_keys(payload).isNotNull()
        )

    # Filter a single-element array to validate and use the result without parsing it twice.
    return F.get(F.get(F.filter(F.array(parsed), is_well_formed), 0)[_END_SENTINEL], 0)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant: string, number, boolean, object, array or null."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    lookup = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    return F.coalesce(
        F.try_element_at(lookup, F.coalesce(spark_type, F.lit("VOID"))), F.lit("number")
    )


def parse_raw_variant(string_fields: Iterable[Column], payload: Column) -> Column:
    """Reparse the payload as a variant with numbers as strings if any of `string_fields` may have been coerced.

    `from_json` coerces booleans, objects and arrays to strings and reformats decimals. Only payloads
    with a potentially coerced field are reparsed, so typical rows are parsed once and return null here.
    """
    may_be_coerced = reduce(
        or_, (field.rlike(_COERCED_VALUE_PATTERN) for field in string_fields)
    )
    return F.when(
        may_be_coerced,
        F.try_parse_json(F.regexp_replace(payload, _NEXT_NUMBER_PATTERN, '$1"$2"')),
    )


def restore_string_field(parsed: Column, raw_variant: Column, path: str) -> Column:
    """Restore a string field from `parse_raw_variant`: numbers keep their source text, other non-strings are null."""
    value = F.try_variant_get(raw_variant, f"$.{path}", "variant")
    return F.when(raw_variant.isNull(), parsed).when(
        F.schema_of_variant(value) == "STRING", value.cast("string")
    )


def field_types(payload: Column) -> Column:
    """Return the distinct top-level (field_name, json_type) pairs of a JSON object."""
    fields = F.map_entries(
        parse_json_object(payload, MapType(StringType(), VariantType()))
    )

    def describe_field(field: Column) -> Column:
        return F.struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        )

    return F.array_distinct(F.transform(fields, describe_field))


def to_json_payload(*fields: Column | str) -> Column:
    """Serialize the non-null `fields` as a JSON object, with UTC timestamps at microsecond precision."""
    return F.to_json(
        F.struct(*fields), {**_UTC_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"}
    )
