"""Parse JSON documents as variants and extract typed values."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from moundworks.functions.spelling import parse_literal

# Randomly generated so that a document cannot spoof the end-of-input sentinel.
_END_SENTINEL = uuid.uuid4().hex

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_json_object(spark: SparkSession, text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by a sentinel, which must be parsed as the second element.

    For duplicate keys, the last value is kept. Spark only supports this through a session config,
    which this function enables unless the user has set it.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)

    def unwrap_if_valid(wrapped: Column) -> Column:
        is_valid = try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return when(is_valid, try_variant_get(wrapped, "$[0]", "variant"))

    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    # Bind the result to a lambda argument so the text is parsed once rather than once per reference.
    return when(text.rlike(r"\A\s*\{"), transform(array(parsed), unwrap_if_valid)[0])


def build_struct_type(types: Mapping[str, str]) -> str:
    """Build a nested struct type string from a mapping of dotted paths to types.

    Casting to this type traverses a document once, rather than once per path lookup. Fields that
    are missing or have a different structure become null.
    """
    fields = []
    for name in dict.fromkeys(path.partition(".")[0] for path in types):
        nested = {
            path.removeprefix(f"{name}."): dtype
            for path, dtype in types.items()
            if path.startswith(f"{name}.")
        }
        fields.append(
            f"`{name}`:{build_struct_type(nested) if nested else types[name]}"
        )
    return f"struct<{','.join(fields)}>"


def raw_type(data_type: str) -> str:
    """Return the intermediate type used to extract a value before `cast_json_value` validates it.

    Casting directly to `data_type` would accept true as a number and truncate 1.5 to an integer.
    """
    return "variant" if data_type == "string" else "string"


def cast_json_value(raw: Column, data_type: str) -> Column:
    """Cast a JSON value to `data_type` if it has that type or is a string with a valid literal; otherwise null."""
    if data_type == "string":
        return when(schema_of_variant(raw) == "STRING", raw.cast("string"))
    return parse_literal(raw, data_type, allow_nan=False)


def has_cast_error(raw: Column, data_type: str) -> Column:
    """Return whether a JSON value is present and non-null but cannot be cast to `data_type`."""
    is_present = isnotnull(raw.cast("string"))
    return is_present & isnull(cast_json_value(raw, data_type))
