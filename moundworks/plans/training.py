"""Production training: tune on one season, evaluate once on a holdout set, and register a new model version."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from moundworks.models.features import ENGINEERED
from moundworks.models.model import FittedModel
from moundworks.models.registry import CHAMPION, MODEL_NAME, Registry
from moundworks.models.tracking import Experiment
from moundworks.models.training_set import training_set
from moundworks.models.tuning import PRODUCTION_SEARCH, Search
from moundworks.operators.population import build_training_features
from moundworks.operators.splits import TEST, TRAIN, VALIDATION, three_way_split
from moundworks.plans.development import refit, stored_split, tune
from moundworks.schema import SILVER_TABLE, TRAIN_SEASON
from moundworks.sources.namespace import Namespace

log = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "staging", "prod")


@dataclass(frozen=True)
class TrainingReport:
    model_name: str
    version: int
    alias: str | None
    replaced_version: int | None
    experiment_id: str
    rows_by_side: Counter[str]
    best_trial: int
    metrics: Mapping[str, float | None]


def train_and_register(
    namespace: Namespace,
    pitches: DataFrame,
    season: int = TRAIN_SEASON,
    search: Search = PRODUCTION_SEARCH,
    environment: str = "dev",
    alias: str = CHAMPION,
    workflow: str = "production_training",
    tags: Mapping[str, str] | None = None,
    source_table: str = SILVER_TABLE,
) -> TrainingReport:
    """Train a model, register it as the next version and point `alias` at it, unless `alias` is blank.

    The saved model is reloaded before registration to verify that it can make predictions.
    """
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"Unknown environment {environment!r}; choose from {', '.join(ENVIRONMENTS)}."
        )
    split = stored_split(three_way_split(build_training_features(pitches, season)))
    experiment = Experiment(
        namespace,
        workflow,
        source_table,
        environment=environment,
        split_strategy=split.strategy,
    )
    with training_set(split.side(TRAIN), ENGINEERED, search.bins) as train_data:
        best_trial = tune(experiment, train_data, split, search)
    _, final_run = refit(
        experiment,
        split.side(TRAIN, VALIDATION),
        split.side(TEST),
        best_trial.recipe,
        validation_rmse=best_trial.error,
    )

    registry = Registry(namespace)
    version = registry.register(FittedModel.load(namespace.spark, final_run.model_path))
    # Update the alias first: scoring depends on it, while nothing depends on the tags.
    alias = alias.strip()
    replaced_version = registry.move_alias(alias, version) if alias else None
    provenance = {"workflow": workflow, "model_path": final_run.model_path}
    registry.tag(
        version,
        {
            "environment": environment,
            "evaluation_season": season,
            **provenance,
            **(tags or {}),
        },
    )

    report = TrainingReport(
        model_name=MODEL_NAME,
        version=version,
        alias=alias or None,
        replaced_version=replaced_version,
        experiment_id=experiment.id,
        rows_by_side=split.sizes,
        best_trial=best_trial.number,
        metrics=final_run.metrics,
    )
    log.info("%s", report)
    return report


def train_candidate(
    namespace: Namespace,
    pitches: DataFrame,
    season: int = TRAIN_SEASON,
    search: Search = PRODUCTION_SEARCH,
    environment: str = "dev",
    workflow: str = "candidate_training",
    source_table: str = SILVER_TABLE,
) -> TrainingReport:
    """Run production training and register the version as a candidate without updating any alias."""
    tags = {"promotion_status": "candidate"}
    training_args = (namespace, pitches, season, search, environment)
    return train_and_register(
        *training_args,
        alias="",
        workflow=workflow,
        tags=tags,
        source_table=source_table,
    )
