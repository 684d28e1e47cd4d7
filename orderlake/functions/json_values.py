"""Strict JSON parsing and JSON type checks.

Values are parsed as variants, which preserve information that ``from_json`` loses: whether ``5`` was quoted,
and whether a field was null or missing.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType

# The markers are random so that input documents cannot spoof them.
_END_MARK = uuid.uuid4().hex
_NUMBER_MARK = uuid.uuid4().hex
# Captures the text before the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# Detects possible numbers that parsing would reformat or round: -0, a fraction, an exponent or over 38 digits.
_LOSSY_NUMBER = r"[:,\[](?<!\d:)\s*+(?=[-\d])(?:-0|-?\d++[.eE]|-?\d{39})"
_MICROSECOND_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def parse_strict(text: Column, target_type: str = "variant", path: str = "") -> Column:
    """Parse JSON and return the value at the dotted ``path``, or null unless the entire input is strict JSON.

    Spark's parser ignores anything after the first value. Wrapping the input in an array with a trailing
    sentinel forces the parser to consume all of it.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARK}"]')))

    def extract_single_value(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "string") == _END_MARK
        return when(
            is_single_value,
            try_variant_get(parsed, _json_path(path, "$[0]"), target_type),
        )

    return transform(array(wrapped), extract_single_value)[0]


def quote_numbers(text: Column, marker: str = "") -> Column:
    """Quote every number in valid JSON text so that ``24.50`` is not read back as ``24.5``."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{marker}$2"')


def escape_numbers(text: Column) -> Column:
    """Escape JSON numbers as marker-prefixed strings for a lossless second parse. Return null if none need it."""
    return when(text.rlike(_LOSSY_NUMBER), quote_numbers(text, _NUMBER_MARK))


def to_json_preserving_numbers(value: Column, escaped: Column) -> Column:
    """Serialize a value as single-line JSON, restoring the numbers from its parsed ``escape_numbers`` copy, if any."""
    unescaped_json = regexp_replace(to_json(escaped), f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return coalesce(strip_number_markers(unescaped_json), to_json(value))


def strip_number_markers(text: Column) -> Column:
    return replace(text, lit(_NUMBER_MARK))


def text_at(value: Column, path: str = "") -> Column:
    """Return the value at the dotted path as a string regardless of JSON type, or null if it is null or missing."""
    return try_variant_get(value, _json_path(path), "string")


def is_string(value: Column, path: str = "") -> Column:
    return schema_of_variant(
        try_variant_get(value, _json_path(path), "variant")
    ).eqNullSafe("STRING")


def is_object(value: Column, path: str = "") -> Column:
    return try_variant_get(value, _json_path(path), "struct<>").isNotNull()


def string_at(value: Column, path: str) -> Column:
    """Return the value at the dotted path if it is a JSON string, otherwise null."""
    return when(is_string(value, path), text_at(value, path))


def object_fields(value: Column) -> Column:
    """Convert a JSON object to a map of field names to values. Return null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_by_first_char = {
        '"': "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_map = create_map(
        *(lit(text) for pair in type_by_first_char.items() for text in pair)
    )
    return coalesce(
        try_element_at(type_map, substring(to_json(value), 1, 1)), lit("number")
    )


def type_at(value: Column, path: str) -> Column:
    """Return the ``json_type`` of the value at the dotted path, or null if it is missing."""
    field_value = try_variant_get(value, _json_path(path), "variant")
    return when(field_value.isNotNull(), json_type(field_value))


def to_exact_json(value: Column) -> Column:
    """Serialize a struct or array to JSON that round-trips through ``array_literal`` with microsecond precision."""
    return to_json(value, _MICROSECOND_JSON_OPTIONS)


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build a single array literal from JSON-like Python values, avoiding one expression per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def _json_path(dotted_path: str, root: str = "$") -> str:
    return f"{root}.{dotted_path}" if dotted_path else root
