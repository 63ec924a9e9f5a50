"""Exceptions and validation for job inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingTableError(LookupError):
    """A table that the job reads does not exist."""


class TableExistsError(RuntimeError):
    """The target table already exists and overwriting is disabled."""


class MissingColumnsError(ValueError):
    """The input is missing required columns."""


class NoRowsError(ValueError):
    """The job has no rows to process."""


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise `MissingColumnsError` with the sorted names of any `columns` missing from `df` (case-sensitive)."""
    missing = sorted(set(columns).difference(df.columns))
    if missing:
        raise MissingColumnsError(
            f"Columns needed for {purpose} are missing: {', '.join(missing)}"
        )
