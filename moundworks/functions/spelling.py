"""Strict parsing of typed values from strings.

A Spark cast accepts '2024' as a date, 'yes' as a boolean and '1d' as a double. These functions only
accept valid literals of the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"\d{4}-\d\d-\d\d"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"

# Regex for each kind of literal.
LITERAL_PATTERNS = {
    "integer": r"[+-]?\d+",
    "decimal": _DECIMAL,
    "number": rf"{_DECIMAL}|NaN",
    "date": _DATE,
    "timestamp": rf"{_DATE}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?{_ZONE}?",
    "boolean": r"(?i)true|false",
}

_TYPE_TO_KIND = {
    "int": "integer",
    "bigint": "integer",
    "double": "number",
    "string": "text",
}


def get_type_kind(data_type: str) -> str:
    """Return the kind of a Spark type: integer, number, text, or the type name without precision."""
    base_type = data_type.partition("(")[0]
    return _TYPE_TO_KIND.get(base_type, base_type)


def matches_literal_pattern(text: Column, kind: str) -> Column:
    """Return whether `text` fully matches the literal pattern for `kind`."""
    return text.rlike(rf"\A(?:{LITERAL_PATTERNS[kind]})\z")


def parse_literal(text: Column, data_type: str, allow_nan: bool = True) -> Column:
    """Parse `text` as `data_type`, returning null if invalid. Timestamps without a time zone are read as UTC."""
    kind = get_type_kind(data_type)
    if kind == "text":
        return text
    is_valid = matches_literal_pattern(
        text, "decimal" if kind == "number" and not allow_nan else kind
    )
    if kind == "timestamp":
        text = when(text.rlike(rf"{_ZONE}\z"), text).otherwise(
            concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
        )
    return when(is_valid, text.try_cast(data_type))


def cast_exact_integer(value: Column, data_type: str) -> Column:
    """Cast a numeric or string value to the integer `data_type`, returning null unless it is a whole number."""
    number = parse_literal(value.cast("string"), "decimal(38,18)")
    return when(number % 1 == 0, number.try_cast(data_type))
