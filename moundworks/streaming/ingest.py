"""Ingest raw game files into the bronze documents table, then into the silver pitches table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    octet_length,
    substring_index,
)

from moundworks.cluster import broadcast_if_small
from moundworks.operators.feeds import game_value, parse_feeds, build_silver_pitches
from moundworks.schema import BRONZE_TABLE, SILVER_TABLE
from moundworks.sources.namespace import Namespace
from moundworks.streaming.upsert import MergeOnReadTable, build_dedup_sql

CURRENT_PITCHES_TABLE = "silver_current_pitches"
CURRENT_FILES_TABLE = "current_game_files"

SILVER_DESCRIPTION = (
    "One row per tracked pitch, with mirrored measures, approach angle and run value."
)


def to_bronze(files_df: DataFrame) -> DataFrame:
    """Parse each non-blank file into a `document`, adding lineage columns and ingestion timestamps."""
    run_start = lit(datetime.now(timezone.utc))
    files_with_metadata = files_df.filter(col("body").rlike(r"(?U)\S")).select(
        "file_path",
        substring_index("file_path", "/", -1).alias("file_name"),
        octet_length("body").cast("bigint").alias("file_size"),
        "file_modification_time",
        "body",
    )
    return parse_feeds(files_with_metadata).withColumns(
        {
            "is_valid": col("document").isNotNull(),
            "game_pk": game_value("game_pk"),
            "file_batch_time": run_start,
            "last_update_time": greatest(current_timestamp(), run_start),
        }
    )


def append_bronze(namespace: Namespace, files_df: DataFrame) -> None:
    """Append each available file in `files_df` to the bronze table exactly once."""
    namespace.append_stream(to_bronze(files_df), BRONZE_TABLE)


def append_silver(namespace: Namespace, strict: bool = False) -> None:
    """Append pitches from new bronze rows to the silver table, without deduplicating."""
    pitches = build_silver_pitches(namespace.stream(BRONZE_TABLE), strict)
    namespace.append_stream(pitches, SILVER_TABLE, partition_by=["season"])
    namespace.describe(SILVER_TABLE, SILVER_DESCRIPTION)


def upsert_games(namespace: Namespace, bronze_df: DataFrame) -> DataFrame:
    """Upsert games into a silver table holding only the pitches of each game's latest valid file, and return it.

    `bronze_df` is a stream of bronze rows. The latest file per game is tracked in a separate table, so a
    late-arriving older file has no effect even if the latest file has no pitches.
    """
    documents = bronze_df.select(
        "game_pk", "file_path", "file_modification_time", "file_batch_time", "document"
    )
    order_by = ["file_modification_time", "file_path", "batch_id"]

    def get_files(batch_df: DataFrame, batch_id: int) -> DataFrame:
        files_df = batch_df.filter(col("game_pk").isNotNull()).withColumn(
            "batch_id", lit(batch_id)
        )
        return files_df.select("game_pk", *order_by)

    def get_pitches(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return build_silver_pitches(batch_df).withColumn("batch_id", lit(batch_id))

    file_schema = get_files(documents, 0).schema
    pitch_schema = get_pitches(documents, 0).schema
    dedup_sql = build_dedup_sql(file_schema.names, ["game_pk"], order_by)
    latest_files_sql = (
        f"SELECT file_path, batch_id FROM {namespace.qualified(CURRENT_FILES_TABLE)}"
    )
    latest_pitches_sql = (
        f"SELECT * FROM {{rows}} WHERE (file_path, batch_id) IN ({latest_files_sql})"
    )
    current_files = MergeOnReadTable(
        namespace, CURRENT_FILES_TABLE, file_schema, dedup_sql
    )
    current_pitches = MergeOnReadTable(
        namespace, CURRENT_PITCHES_TABLE, pitch_schema, latest_pitches_sql
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_files = broadcast_if_small(
            current_files.resolve(get_files(batch_df, batch_id)), "winning-files"
        )
        # Pitches are not visible until their file records are committed, so each game updates atomically.
        current_pitches.add(
            get_pitches(
                batch_df.join(latest_files, order_by[:2], "left_semi"), batch_id
            ),
            batch_id,
        )
        current_files.add(latest_files, batch_id)

    namespace.for_each_batch(documents, CURRENT_PITCHES_TABLE, upsert_batch)
    return current_pitches.read().drop("batch_id")
