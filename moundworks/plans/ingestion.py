"""Load the silver pitch table from either raw game files or the published CSV export."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from moundworks.functions.spelling import cast_exact_integer
from moundworks.operators.summaries import compute_coverage
from moundworks.schema import BRONZE_TABLE, PITCH_TABLE_TYPES, SILVER_TABLE
from moundworks.sources.namespace import Namespace
from moundworks.sources.raw_files import stream_feed_files
from moundworks.sources.release_csv import cast_to_types, with_inferred_types
from moundworks.storage import SharedPath
from moundworks.streaming.ingest import append_bronze, append_silver

log = logging.getLogger(__name__)

EXAMPLE_ROWS = 5


@dataclass(frozen=True)
class IngestionReport:
    bronze_table: str
    silver_table: str
    raw_folder: str
    files: int
    silver_rows: int


@dataclass(frozen=True)
class ImportReport:
    silver_table: str
    rows: int
    examples: list[Row]


def ingest_feeds(
    namespace: Namespace,
    raw_folder: str,
    strict: bool = False,
    files_per_batch: int | None = None,
) -> IngestionReport:
    """Incrementally load new files from `raw_folder` into bronze, then new bronze rows into silver.

    Each stream has its own checkpoint, so the job can be stopped at any point and safely rerun.
    """
    SharedPath(namespace.spark, raw_folder).make_folder()
    append_bronze(
        namespace, stream_feed_files(namespace.spark, raw_folder, files_per_batch)
    )
    append_silver(namespace, strict)
    report = IngestionReport(
        bronze_table=namespace.qualified(BRONZE_TABLE),
        silver_table=namespace.qualified(SILVER_TABLE),
        raw_folder=raw_folder,
        files=namespace.count(BRONZE_TABLE),
        silver_rows=namespace.count(SILVER_TABLE),
    )
    log.info("%s", report)
    return report


def import_release(
    namespace: Namespace,
    raw_df: DataFrame,
    overwrite: bool = True,
    canonical_types: bool = False,
) -> ImportReport:
    """Write every row of the CSV export (`raw_df`, read as strings) to silver, without quality checks.

    Column types are inferred by default, so a single 'NA' makes a column a string. With
    `canonical_types`, columns are cast to the pitch table schema and such values become null.
    """
    pitches = cast_to_types(raw_df) if canonical_types else with_inferred_types(raw_df)
    partition_columns = ["season"] if {"season"} < set(pitches.columns) else []
    description = "Pitches of the CSV export."
    namespace.write(
        pitches,
        SILVER_TABLE,
        overwrite=overwrite,
        description=description,
        partition_by=partition_columns,
    )
    silver = namespace.read(SILVER_TABLE)
    report = ImportReport(
        namespace.qualified(SILVER_TABLE), silver.count(), silver.take(EXAMPLE_ROWS)
    )
    log.info("%s", report)
    return report


def compute_silver_coverage(namespace: Namespace) -> DataFrame:
    """Compute silver coverage by season, regardless of the imported types of `season` and `pitcher_id`."""
    typed_ids = {
        name: cast_exact_integer(col(name), PITCH_TABLE_TYPES[name])
        for name in ("season", "pitcher_id")
    }
    return compute_coverage(namespace.read(SILVER_TABLE).withColumns(typed_ids))
