"""Queries that load and publish the bronze and silver tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moundworks.cluster import create_small_df, repartition_small_scan
from moundworks.errors import TableExistsError
from moundworks.operators.summaries import summarize_by_season_and_type
from moundworks.plans.ingestion import (
    import_release,
    compute_silver_coverage,
    ingest_feeds,
)
from moundworks.queries.tables import stream_game_feeds, read_pitch_history
from moundworks.schema import (
    BRONZE_TABLE,
    IDENTITY_COLUMNS,
    PITCH_KEY,
    SCORING_SEASON,
    SILVER_COLUMNS,
    SILVER_TABLE,
    TARGET,
    TRAIN_SEASON,
)
from moundworks.sources.namespace import Namespace
from moundworks.sources.parquet import read_table
from moundworks.sources.raw_files import land_files, stream_feed_files
from moundworks.sources.release_csv import cast_to_types, read_release, reconcile_schema
from moundworks.streaming.change_feed import publish_changes
from moundworks.streaming.ingest import append_bronze, append_silver, upsert_games


def materialize_pitch_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the game files, ingest them into bronze and silver, and summarize by season and pitch type."""
    namespace = Namespace.fresh(spark, "ingestion")
    land_files(read_table(spark, data_dir, "game_feeds"), namespace.raw_folder)
    ingest_feeds(namespace, namespace.raw_folder)
    return summarize_by_season_and_type(namespace.read(SILVER_TABLE))


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the game files, ingest each once, and return the bronze table without the `document` column."""
    namespace = Namespace.fresh(spark, "bronze")
    land_files(read_table(spark, data_dir, "game_feeds"), namespace.raw_folder)
    append_bronze(namespace, stream_feed_files(spark, namespace.raw_folder))
    return namespace.read(BRONZE_TABLE).drop("document")


def silver_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the game feeds through bronze into silver and return the silver table."""
    namespace = Namespace.fresh(spark, "silver")
    append_bronze(namespace, stream_game_feeds(spark, data_dir))
    append_silver(namespace)
    return namespace.read(SILVER_TABLE).select(*SILVER_COLUMNS)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate ingestion restarts and report how many rows each of three runs adds to the same tables.

    The first run ingests files from before the scoring season and stops after bronze. The second
    ingests the remaining files and runs both streams. The third has no new input.
    """
    namespace = Namespace.fresh(spark, "restart")
    feeds_df = read_table(spark, data_dir, "game_feeds")
    is_before_cutoff = col("file_modification_time") < datetime(
        SCORING_SEASON, 1, 1, tzinfo=timezone.utc
    )
    runs = [
        (feeds_df.filter(is_before_cutoff), False),
        (feeds_df.filter(~is_before_cutoff), True),
        (None, True),
    ]

    report, before = [], {"bronze_rows": 0, "silver_rows": 0}
    for run_number, (new_files_df, run_silver) in enumerate(runs, 1):
        if new_files_df is not None:
            land_files(new_files_df, namespace.raw_folder)
        append_bronze(namespace, stream_feed_files(spark, namespace.raw_folder))
        if run_silver:
            append_silver(namespace)
        after = {
            "bronze_rows": namespace.count(BRONZE_TABLE),
            "silver_rows": namespace.count(SILVER_TABLE),
        }
        report.append(
            {
                "run_number": run_number,
                **{f"new_{name}": after[name] - before[name] for name in after},
                **after,
            }
        )
        before = after
    counts_schema = "new_bronze_rows bigint, new_silver_rows bigint, bronze_rows bigint, silver_rows bigint"
    return create_small_df(spark, report, f"run_number int, {counts_schema}")


def refresh_games_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each game from its latest valid file, replacing earlier loads, and return the current pitches."""
    namespace = Namespace.fresh(spark, "refresh")
    append_bronze(namespace, stream_game_feeds(spark, data_dir))
    current_df = upsert_games(namespace, namespace.stream(BRONZE_TABLE))
    return current_df.select(
        *PITCH_KEY, "pitch_type", "release_speed", TARGET, "file_path"
    )


def load_release_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV export as the silver table and return pitch and pitcher counts by season."""
    namespace = Namespace.fresh(spark, "release")
    import_release(namespace, _read_release_text(spark, data_dir))
    return compute_silver_coverage(namespace)


def release_csv_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every row of the CSV export to the canonical pitch table schema."""
    return cast_to_types(_read_release_text(spark, data_dir))


def release_schema_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the CSV export's inferred types and the pitch history schema."""
    canonical_types = dict(read_pitch_history(spark, data_dir).dtypes)
    return reconcile_schema(_read_release_text(spark, data_dir), canonical_types)


def guarded_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise overwrite protection: create a table, then write to it without and with `overwrite`."""
    namespace = Namespace.fresh(spark, "publishing")
    table = "season_pitches"
    history_df = read_pitch_history(spark, data_dir)
    initial_df = history_df.filter(col("season") == TRAIN_SEASON)
    replacement_df = history_df.filter(col("season") == SCORING_SEASON).select(
        *IDENTITY_COLUMNS
    )

    report = []
    for attempt, (df, overwrite) in enumerate(
        [(initial_df, False), (replacement_df, False), (replacement_df, True)], 1
    ):
        outcome = "replaced" if namespace.exists(table) else "created"
        try:
            namespace.write(
                df, table, overwrite=overwrite, description="The pitches of one season."
            )
        except TableExistsError:
            outcome = "refused"
        table_df = namespace.read(table)
        table_stats = {
            "table_rows": table_df.count(),
            "table_columns": len(table_df.columns),
        }
        report.append({"attempt": attempt, "outcome": outcome, **table_stats})
    return create_small_df(
        spark,
        report,
        "attempt int, outcome string, table_rows bigint, table_columns int",
    )


def pitch_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the change feed of pitches inserted, updated or deleted by each load."""
    return publish_changes(
        Namespace.fresh(spark, "changes"), read_pitch_history(spark, data_dir)
    )


def _read_release_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_release(
        repartition_small_scan(read_table(spark, data_dir, "release_files"))
    )
