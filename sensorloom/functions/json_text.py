"""Strict parsing of JSON string columns."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    from_json,
    get,
    left,
    lit,
    map_entries,
    nvl,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from sensorloom.functions.columns import once

# Disable the non-standard JSON extensions that Spark accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
FAIL_FAST_OPTIONS = {**STRICT_JSON_OPTIONS, "mode": "FAILFAST"}

_SENTINEL_FIELD = "_seal"
_FLAT_OBJECT_PATTERN = r"\A\{[^\[{}]*+\}[ \t]*+\z"
_GENERIC_OBJECT_TYPE = MapType(StringType(), StringType())
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
# JSON type by a value's first character, after strings are tagged with `|`. Anything else is a number.
_JSON_TYPE_BY_PREFIX = {
    "|": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}
# Values that all parsers interpret identically: no surrogate escape, exponent, overflow or negative zero.
_SIMPLE_INTEGER_PATTERN = r"(?:-(?![0.]++(?!\d)))?+(?:0|[1-9]\d{0,17}+)"
_SIMPLE_VALUE_PATTERNS = {
    "string": r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{XDigit}{4})*+"',
    "bigint": _SIMPLE_INTEGER_PATTERN,
    "double": rf"{_SIMPLE_INTEGER_PATTERN}(?:\.\d{{1,20}}+)?+",
}


def try_parse_document(
    text: str, schema: StructType | MapType | ArrayType, **options: str
) -> Column:
    """Parse `text` as exactly one object or one array of objects, returning null otherwise.

    `from_json` ignores content after the first value and accepts an object where an array is
    expected. To detect both, the text is parsed as the first element of a two-element array. The
    second is a sentinel containing the text's hash, and appears at that index only if the text was
    a single complete value. Struct results gain an extra sentinel field, so select fields by name.
    """
    is_array = isinstance(schema, ArrayType)
    record_type = _add_sentinel_field(schema.elementType if is_array else schema)
    prefix, suffix = (
        (f'[{{"{_SENTINEL_FIELD}":"', '"}]')
        if is_array
        else (f'{{"{_SENTINEL_FIELD}":"', '"}')
    )
    text_hash = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(f",{prefix}"), text_hash, lit(f"{suffix}]"))
    parsed = from_json(
        wrapped,
        ArrayType(ArrayType(record_type) if is_array else record_type),
        STRICT_JSON_OPTIONS | options,
    )

    def extract_if_valid(items: Column) -> Column:
        sentinel = get(items, 1)
        return when(
            (get(sentinel, 0) if is_array else sentinel)[_SENTINEL_FIELD] == text_hash,
            get(items, 0),
        )

    return transform(array(parsed), extract_if_valid)[0]


def parse_object_strict(
    text: str, schema: StructType, nesting_allowed: Column
) -> Column:
    """Parse like `try_parse_document`, but fail on malformed JSON and use a fast path for flat objects.

    An object whose only closing brace ends the text has no trailing or nested content, so it is
    parsed directly. Any other text yields null unless `nesting_allowed` is true for that row.
    """
    fast_path = from_json(text, _add_sentinel_field(schema), FAIL_FAST_OPTIONS)
    fallback = when(
        nesting_allowed, try_parse_document(text, schema, **FAIL_FAST_OPTIONS)
    )
    return when(col(text).rlike(_FLAT_OBJECT_PATTERN), fast_path).otherwise(fallback)


def try_parse_simple_object(text: str, schema: StructType) -> Column:
    """Parse `text` if it is one object of simple values whose names and types match `schema`; else null.

    Validation uses a regex, which is much cheaper than parsing to check the type of each value.
    """
    names_by_pattern = defaultdict(list)
    for field in schema:
        names_by_pattern[_SIMPLE_VALUE_PATTERNS[field.dataType.simpleString()]].append(
            re.escape(field.name)
        )
    member_pattern = "|".join(
        rf'(?:{"|".join(names_by_pattern[pattern])})" *+: *+(?:{pattern}|null)'
        for pattern in names_by_pattern
    )
    object_pattern = (
        rf'\A\{{ *+(?:"(?:{member_pattern}) *+(?:, *+(?=")|(?=\}})))*+\}} *+\z'
    )
    return when(
        col(text).rlike(object_pattern), from_json(text, schema, STRICT_JSON_OPTIONS)
    )


def with_parsed_document(
    df: DataFrame,
    text: str,
    schema: StructType | MapType | ArrayType,
    output_col: str,
    **options: str,
) -> DataFrame:
    """Add a column with the result of `try_parse_document` on `text`, evaluated once per row."""
    return df.withColumn(output_col, once(try_parse_document(text, schema, **options)))


def with_object_members(df: DataFrame, text: str, output_col: str) -> DataFrame:
    """Add a column with the result of `parse_object_members`, or null if `text` is not a single object."""
    members = when(col(output_col).isNotNull(), parse_object_members(col(text)))
    return with_parsed_document(df, text, _GENERIC_OBJECT_TYPE, output_col).withColumn(
        output_col, once(members)
    )


def parse_object_members(text: Column) -> Column:
    """Parse a well-formed object's top-level members into structs of `field_name`, `json_type` and `value`.

    String values are decoded. Other values are returned as JSON, with numbers preserved verbatim.
    """
    return _decode_tagged_members(
        from_json(_tag_value_types(text), _GENERIC_OBJECT_TYPE, STRICT_JSON_OPTIONS)
    )


def parse_array_members(text: Column) -> Column:
    """Parse each object in a well-formed array of objects, as `parse_object_members` does."""
    return transform(
        from_json(
            _tag_value_types(text), ArrayType(_GENERIC_OBJECT_TYPE), STRICT_JSON_OPTIONS
        ),
        _decode_tagged_members,
    )


def _tag_value_types(text: Column) -> Column:
    """Tag JSON values by type, rewriting the string "x" as `"|x"` and the number 1.10 as `"1.10|"`.

    Without tags, the parser would round numbers and lose track of which values were strings.
    """
    return regexp_replace(
        text, rf'"({_STRING_BODY_PATTERN})"|(-?\d[\d.eE+-]*+)', '"$2|$1"'
    )


def _decode_tagged_members(tagged_map: Column) -> Column:
    type_by_prefix = create_map(
        *[lit(item) for pair in _JSON_TYPE_BY_PREFIX.items() for item in pair]
    )

    def decode_member(member: Column) -> Column:
        value = member.value
        prefix = left(member.value, lit(1))
        json_type = when(value.isNull(), "null").otherwise(
            nvl(type_by_prefix[prefix], lit("number"))
        )
        untagged = regexp_replace(
            value, rf'(")\|({_STRING_BODY_PATTERN}")|"([^"|]++)\|"|\|\z', "$1$2$3"
        )
        decoded = when(prefix == "|", substr(value, lit(2))).otherwise(untagged)
        field_name = substr(member.key, lit(2))
        return struct(
            field_name.alias("field_name"),
            json_type.alias("json_type"),
            decoded.alias("value"),
        )

    return transform(map_entries(tagged_map), decode_member)


def _add_sentinel_field(record_type: StructType | MapType) -> StructType | MapType:
    if isinstance(record_type, StructType):
        return StructType([*record_type, StructField(_SENTINEL_FIELD, StringType())])
    return record_type
