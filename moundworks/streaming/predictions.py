"""Score streaming pitches and incrementally maintain tables derived from the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from moundworks.cluster import materialize
from moundworks.functions.values import nan_to_null
from moundworks.models.registry import AliasedModel
from moundworks.operators.population import filter_fastballs
from moundworks.operators.scoring import build_prediction_rows
from moundworks.operators.summaries import (
    MIN_FASTBALLS,
    PITCHER_KEY,
    aggregate_by_pitcher,
)
from moundworks.schema import ACTUAL, PITCH_KEY, PREDICTED, SCORING_SEASON
from moundworks.sources.namespace import Namespace
from moundworks.streaming.upsert import MergeOnReadTable, build_dedup_sql

STREAMED_PREDICTIONS_TABLE = "streamed_predictions"
LATEST_PREDICTIONS_TABLE = "latest_predictions"
STANDINGS_TABLE = "pitcher_standings"


def score_new_pitches(
    namespace: Namespace,
    pitches_df: DataFrame,
    model: AliasedModel,
    season: int = SCORING_SEASON,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score the season's unprocessed fastballs in `pitches_df`, append the predictions, and return the table."""
    scored_df = build_prediction_rows(
        filter_fastballs(pitches_df, season), model, current_timestamp(), keep
    )
    namespace.append_stream(scored_df, STREAMED_PREDICTIONS_TABLE)
    return namespace.read(STREAMED_PREDICTIONS_TABLE)


def upsert_latest_predictions(
    namespace: Namespace, predictions_df: DataFrame
) -> DataFrame:
    """Upsert new predictions into a table of the latest prediction per pitch, and return the table.

    Ties on `scored_at` are broken by the highest model version, then the highest predicted and actual values.
    """
    value_columns = [nan_to_null(name).alias(name) for name in (PREDICTED, ACTUAL)]
    updates_df = predictions_df.select(
        *PITCH_KEY, "model_version", "scored_at", *value_columns
    )
    order_by = [
        "scored_at",
        "try_cast(model_version AS decimal(38,0))",
        PREDICTED,
        ACTUAL,
    ]
    dedup_sql = build_dedup_sql(updates_df.columns, PITCH_KEY, order_by)
    latest_table = MergeOnReadTable(
        namespace, LATEST_PREDICTIONS_TABLE, updates_df.schema, dedup_sql
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_table.add(latest_table.resolve(batch_df), batch_id)

    namespace.for_each_batch(updates_df, LATEST_PREDICTIONS_TABLE, upsert_batch)
    return latest_table.read()


def update_standings(
    namespace: Namespace, predictions_df: DataFrame, min_fastballs: int = MIN_FASTBALLS
) -> DataFrame:
    """Update each pitcher's fastball count and mean prediction, and return the table.

    Running totals are kept in the streaming state store. Only pitchers with new rows are written.
    """
    totals_df = aggregate_by_pitcher(predictions_df).withColumn(
        "qualified", col("fastballs") >= min_fastballs
    )
    # Counts increase monotonically, so the row with the most fastballs is the latest.
    dedup_sql = build_dedup_sql(totals_df.columns, PITCHER_KEY, ["fastballs"])
    standings_table = MergeOnReadTable(
        namespace, STANDINGS_TABLE, totals_df.schema, dedup_sql
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state is committed only if the batch is consumed, so materialize it even on a replay.
        standings_table.add(materialize(batch_df, "standings"), batch_id)

    namespace.for_each_batch(
        totals_df, STANDINGS_TABLE, upsert_batch, output_mode="update"
    )
    return standings_table.read()
