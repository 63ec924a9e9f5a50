"""End-to-end pipeline from raw game files to monitored predictions, within a single namespace."""

from __future__ import annotations

from dataclasses import dataclass

from moundworks.models.registry import Registry
from moundworks.models.tuning import PRODUCTION_SEARCH, Search
from moundworks.plans.ingestion import IngestionReport, ingest_feeds
from moundworks.plans.monitoring import monitor_predictions
from moundworks.plans.scoring import ScoringReport, score_season
from moundworks.plans.training import TrainingReport, train_and_register
from moundworks.schema import SCORING_SEASON, SILVER_TABLE, TRAIN_SEASON
from moundworks.sources.namespace import Namespace
from moundworks.streaming.monitor import Monitor


@dataclass(frozen=True)
class PipelineReport:
    ingestion: IngestionReport
    training: TrainingReport
    scoring: ScoringReport
    monitor: Monitor


def run_pipeline(
    namespace: Namespace,
    raw_folder: str,
    train_season: int = TRAIN_SEASON,
    scoring_season: int = SCORING_SEASON,
    search: Search = PRODUCTION_SEARCH,
) -> PipelineReport:
    """Run ingestion, training and promotion, scoring, and monitoring, stopping at the first failure.

    Stages exchange data only through the namespace's tables, so each can be rerun independently.
    """
    ingestion = ingest_feeds(namespace, raw_folder)
    training = train_and_register(
        namespace, namespace.read(SILVER_TABLE), train_season, search
    )
    champion = Registry(namespace).resolve()
    scoring = score_season(
        namespace, namespace.read(SILVER_TABLE), champion, scoring_season
    )
    return PipelineReport(ingestion, training, scoring, monitor_predictions(namespace))
