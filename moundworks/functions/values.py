"""Column helpers for missing values, dates and deterministic sampling."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    count,
    covar_pop,
    date_from_unix_date,
    expr,
    isnan,
    isnull,
    lit,
    pmod,
    stddev_pop,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

MICROS_PER_DAY = 86_400_000_000


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the `conditions` that are true for each row. The conditions must not be null."""
    return reduce(add, (condition.cast("int") for condition in conditions), lit(0))


def count_where(condition: Column) -> Column:
    """Count the rows where `condition` is true.

    Avoids `count_if`, whose planning time doubles each time a condition is repeated in one aggregation.
    """
    return count(when(condition, 1))


def safe_corr(col1: str, col2: str) -> Column:
    """Compute `corr` for columns without nulls, returning null instead of failing if either is constant."""
    return try_divide(covar_pop(col1, col2), stddev_pop(col1) * stddev_pop(col2))


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a numeric column so that aggregates skip both."""
    return expr(f"nanvl(double(`{col_name}`), double(NULL))")


def is_nan(df: DataFrame, col_name: str) -> Column:
    """Return whether a column is NaN. The text 'NaN' in a string column does not count."""
    is_float = isinstance(df.schema[col_name].dataType, (DoubleType, FloatType))
    return isnan(col_name) if is_float else lit(False)


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Return whether a column is null or NaN."""
    return isnull(col_name) | is_nan(df, col_name)


def all_present(df: DataFrame, col_names: Iterable[str]) -> Column:
    """Return whether none of the columns is null or NaN."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    checks = [
        f"`{name}` IS NOT NULL" + f" AND NOT isnan(`{name}`)" * (name in float_cols)
        for name in col_names
    ]
    return expr(" AND ".join(checks) or "true")


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Compute exact integer floor division. The denominator must be positive."""
    return call_function("div", numerator - pmod(numerator, denominator), denominator)


def utc_day(col_name: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_micros(col_name), lit(MICROS_PER_DAY)).cast("int")
    )


def seeded_hash(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic, pseudorandom 64-bit hash of `key_cols`.

    Unlike `rand`, it does not depend on partitioning or on task retries. Different salts produce
    independent hashes.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def in_sample_fraction(hash_value: Column, fraction: float) -> Column:
    """Return whether `hash_value` falls in the lowest `fraction` of the signed 64-bit range."""
    return hash_value.cast("double") / 2.0**64 + 0.5 < fraction
