"""Column expressions shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def extract_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Without this, an expression inside an array function's lambda is evaluated once per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def as_hex(value: Column) -> Column:
    """Format a 64-bit long as 16 lowercase hex digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def document_key() -> Column:
    """Build a key that identifies and orders documents, even when ids are duplicated or null.

    Rows with the same id and text count as one document. Null ids sort last, and a hash of the text breaks ties.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("version"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `num_folds` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
