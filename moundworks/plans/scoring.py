"""Batch scoring into the predictions table, either for a full season or incrementally for unscored rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, trunc, unix_micros

from moundworks.functions.values import utc_day
from moundworks.models.registry import AliasedModel
from moundworks.operators.population import filter_fastballs, require_rows
from moundworks.operators.scoring import build_prediction_rows, filter_unscored
from moundworks.operators.summaries import top_pitchers
from moundworks.schema import PREDICTIONS_TABLE, SCORING_SEASON
from moundworks.sources.namespace import Namespace

log = logging.getLogger(__name__)

_DESCRIPTION = "Predicted and actual run value of each fastball, with the model version that scored it."


@dataclass(frozen=True)
class ScoringReport:
    version: int
    alias: str
    rows_scored: int
    predictions_table: str
    top_pitchers: list[Row]


def score_season(
    namespace: Namespace,
    pitches: DataFrame,
    aliased_model: AliasedModel,
    season: int = SCORING_SEASON,
    scored_at: datetime | None = None,
) -> ScoringReport:
    """Score all the season's fastballs, including those with missing inputs, and overwrite the predictions table.

    The overwrite is atomic, so a failed run leaves the previous table in place.
    All rows get the `scored_at` timestamp, which defaults to the current time.
    """
    fastballs = require_rows(
        filter_fastballs(pitches, season), f"fastballs of {season} to score"
    )
    scored = build_prediction_rows(
        fastballs, aliased_model, lit(scored_at or datetime.now(timezone.utc))
    )
    namespace.write(scored, PREDICTIONS_TABLE, overwrite=True, description=_DESCRIPTION)
    predictions = namespace.read(PREDICTIONS_TABLE)
    report = ScoringReport(
        version=aliased_model.version,
        alias=aliased_model.alias,
        rows_scored=predictions.count(),
        predictions_table=namespace.qualified(PREDICTIONS_TABLE),
        top_pitchers=top_pitchers(predictions).collect(),
    )
    log.info("%s", report)
    return report


def score_backlog(
    namespace: Namespace,
    pitches: DataFrame,
    aliased_model: AliasedModel,
    season: int = SCORING_SEASON,
) -> DataFrame:
    """Append predictions for the season's unscored fastballs and return the appended rows."""
    run_timestamp = lit(datetime.now(timezone.utc))
    backlog = filter_unscored(
        filter_fastballs(pitches, season), namespace.read(PREDICTIONS_TABLE)
    )
    namespace.append(
        build_prediction_rows(backlog, aliased_model, run_timestamp), PREDICTIONS_TABLE
    )
    return namespace.read(PREDICTIONS_TABLE).filter(col("scored_at") == run_timestamp)


def replay_scorings(namespace: Namespace, prediction_log: DataFrame) -> None:
    """Rebuild the predictions table and its change feed from a log, with one write per month and model version.

    The first write of each month overwrites the table and the rest append. Versions are written in numeric order.
    """
    version_col = col("model_version")
    micros = unix_micros("scored_at")
    by_run = prediction_log.groupBy(
        trunc(utc_day("scored_at"), "month").alias("month"), version_col
    )
    runs = by_run.agg(F.min(micros), F.max(micros))
    written_months = set()
    for month, version, *bounds in runs.orderBy(
        "month", version_col.try_cast("decimal(38,0)"), version_col
    ).collect():
        in_month = col("scored_at").between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )
        run_predictions = prediction_log.filter(in_month & (version_col == version))
        if month in written_months:
            namespace.append(run_predictions, PREDICTIONS_TABLE)
        else:
            namespace.write(
                run_predictions,
                PREDICTIONS_TABLE,
                overwrite=True,
                description=_DESCRIPTION,
            )
        written_months.add(month)
    if not written_months:
        namespace.write(
            prediction_log, PREDICTIONS_TABLE, overwrite=True, description=_DESCRIPTION
        )
