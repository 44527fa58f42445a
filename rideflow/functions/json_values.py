"""Strict parsers for JSON text and its numbers and timestamps. None raises on malformed input."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_filter,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from rideflow.functions.numbers import finite_or_null

_SPACE = r"\p{IsWhite_Space}*+"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[T ]\d\d(?::\d\d(?::\d\d(?:\.\d{1,9})?)?)?"
_OFFSET = r"([+-])([01]\d|2[0-3]):?([0-5]\d)"

# Spark's JSON parsers ignore trailing content after the first value. To detect it, the input is
# wrapped in an array that ends with this sentinel. Producers cannot guess the sentinel, so it is
# parsed as the second element only if the input was exactly one value.
_MARKER = f"m{secrets.token_hex(8)}"

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Returns false for null."""
    parsed = try_parse_json(_append_marker(text))
    return try_variant_get(parsed, f"$[1].{_MARKER}", "string").isNotNull()


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Returns false for null."""
    starts_with_brace = text.startswith("{") | text.rlike(r"^\s*\{")
    return starts_with_brace & is_json(text)


def sort_json_keys(text: Column) -> Column:
    """Return compact JSON with keys sorted recursively, or null if the text is not a JSON object."""
    # Variants store object keys in sorted order, so casting to string sorts them.
    return when(
        is_json_object(text),
        _restore_numbers(_parse_preserving_numbers(text).cast("string")),
    )


def drop_json_keys(text: Column, keys: Iterable[str]) -> Column:
    """Remove the given top-level keys. The text must be a valid JSON object."""
    json_map = _parse_preserving_numbers(text).cast("map<string, variant>")
    return _restore_numbers(
        to_json(map_filter(json_map, lambda key, _: ~key.isin(*keys)))
    )


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse the named keys of a JSON object in one pass. ``object_fields`` unpacks the result."""
    fields_ddl = ", ".join(f"{key}: string" for key in (*keys, _MARKER))
    # The wrapper key is also secret; otherwise the input could close the array and inject another.
    wrapped_json = concat(lit(f'{{"{_MARKER}":'), _append_marker(text), lit("}"))
    return from_json(
        wrapped_json,
        f"{_MARKER} array<struct<{fields_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def object_fields(parsed: Column) -> Column:
    """Return a struct of the parsed fields, or null if the input was not exactly one JSON object.

    Strings are decoded, other values are returned as compact JSON, and missing or null fields
    become null.
    """
    elements = parsed[_MARKER]
    is_single_object = (
        parsed["corrupt"].isNull() & get(elements, 1)[_MARKER].isNotNull()
    )
    return when(is_single_object, get(elements, 0))


def json_kind(variant: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    sql_type = lower(substring_index(schema_of_variant(variant), "<", 1))
    return (
        when(sql_type.isin("string", "boolean", "object", "array"), sql_type)
        .when(sql_type == "void", "null")
        .otherwise("number")
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only Unicode whitespace."""
    # Fast path: nearly all values start with a visible ASCII character and can skip the regex.
    may_be_blank = (text < "!") | (text > "~")
    return text.isNull() | (may_be_blank & text.rlike(rf"^{_SPACE}\z"))


def as_number(text: Column) -> Column:
    """Parse a finite decimal as a double, or return null. A plain cast accepts '7d' and 'NaN'."""
    decimal_text = regexp_extract(text, rf"^{_SPACE}({_DECIMAL}){_SPACE}\z", 1)
    return finite_or_null(decimal_text.try_cast("double"))


def as_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, or return null if it is invalid. The time zone defaults to UTC.

    A plain cast accepts partial values ('2025-03', '10:15:00'), yet rejects a zone after a time
    without seconds and offsets above 18 hours. In those two cases the offset is applied manually.
    """
    is_iso = text.rlike(rf"^{_DATE}(?:{_TIME}(?:Z|{_OFFSET})?)?\z")
    local_timestamp = regexp_extract(text, f"^{_DATE}{_TIME}", 0).try_cast("timestamp")
    offset_text = regexp_replace(text, rf"^.*{_OFFSET}\z", "$1$2:$3")
    offset = when(text.endswith("Z"), "0:00").otherwise(offset_text)
    fallback_timestamp = local_timestamp - offset.try_cast("interval hour to minute")
    return when(is_iso, coalesce(text.try_cast("timestamp"), fallback_timestamp))


def _parse_preserving_numbers(text: Column) -> Column:
    """Parse to a variant, with numbers as marker-prefixed strings to avoid rounding or overflow."""
    return try_parse_json(regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARKER}$2"'))


def _restore_numbers(text: Column) -> Column:
    return regexp_replace(text, f'"{_MARKER}([^"]*+)"', "$1")


def _append_marker(text: Column) -> Column:
    return concat(lit("["), text, lit(f',{{"{_MARKER}":""}}]'))
