"""Run the pitch jobs against one namespace. Each command prints its report as a line of JSON."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from moundworks.models.recipes import BINS
from moundworks.models.registry import CHAMPION, Registry
from moundworks.models.tracking import Experiment
from moundworks.models.tuning import DEVELOPMENT_SEARCH, PRODUCTION_SEARCH, Search
from moundworks.operators.population import filter_fastballs, build_training_features
from moundworks.operators.splits import season_split
from moundworks.operators.summaries import (
    summarize_features,
    summarize_by_season_and_type,
)
from moundworks.plans import development
from moundworks.plans.chain import run_pipeline
from moundworks.plans.ingestion import (
    import_release,
    compute_silver_coverage,
    ingest_feeds,
)
from moundworks.plans.monitoring import monitor_predictions
from moundworks.plans.scoring import score_backlog, score_season
from moundworks.plans.training import ENVIRONMENTS, train_and_register, train_candidate
from moundworks.schema import (
    BRONZE_TABLE,
    PREDICTIONS_TABLE,
    SCORING_SEASON,
    SILVER_TABLE,
    TRAIN_SEASON,
)
from moundworks.session import build_session
from moundworks.sources.namespace import Namespace
from moundworks.sources.release_csv import read_csv_text
from moundworks.streaming.ingest import upsert_games
from moundworks.streaming.monitor import LOOKBACK_DAYS, Monitor
from moundworks.streaming.predictions import (
    STREAMED_PREDICTIONS_TABLE,
    score_new_pitches,
)

MAX_DISPLAY_ROWS = 100

Command = Callable[[Namespace, argparse.Namespace], dict]


def ingest(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Take new raw game files into the bronze and silver tables."""
    raw_folder = options.raw_folder or namespace.raw_folder
    report = ingest_feeds(
        namespace, raw_folder, options.strict, options.files_per_batch
    )
    if options.refresh:
        upsert_games(namespace, namespace.stream(BRONZE_TABLE))
    _show(
        summarize_by_season_and_type(namespace.read(SILVER_TABLE)),
        "season",
        "pitch_type",
    )
    return vars(report)


def import_csv(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Load an unpacked CSV export as the silver table."""
    text = read_csv_text(namespace.spark, options.folder)
    report = import_release(
        namespace, text, not options.keep_existing, options.canonical_types
    )
    _show(compute_silver_coverage(namespace), "season")
    return vars(report)


def attempts(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Fit six fixed recipes on one season and measure them on another."""
    seasons = {"train_season": options.train_season, "test_season": options.season}
    return _summarize_experiment(
        development.try_attempts(namespace, namespace.read(SILVER_TABLE), **seasons)
    )


def explore(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Fit a baseline and candidates, tune, and refit the winner. Nothing is registered."""
    pitches = namespace.read(SILVER_TABLE)
    _show(summarize_features(filter_fastballs(pitches)), "season", "pitch_type")
    split = season_split(
        build_training_features(pitches), options.train_season, options.season
    )
    return _summarize_experiment(
        development.explore(namespace, split, _build_search(options))
    )


def train(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Tune, test and register a model version, and move an alias to it."""
    job = (
        namespace,
        namespace.read(SILVER_TABLE),
        options.train_season,
        _build_search(options),
        options.environment,
    )
    return vars(
        train_candidate(*job)
        if options.candidate
        else train_and_register(*job, options.alias)
    )


def promote(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Move an alias to a registered version: promote a candidate, or roll back."""
    registry = Registry(namespace)
    replaced = registry.move_alias(options.alias, options.version)
    _show(registry.listing().drop("input_names", "model_path"), "version_number")
    return {
        "alias": options.alias,
        "version": options.version,
        "replaced_version": replaced,
    }


def score(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Score a season's fastballs and replace the predictions table, or add only what is missing."""
    job = (
        namespace,
        namespace.read(SILVER_TABLE),
        Registry(namespace).resolve(options.alias),
        options.season,
    )
    return (
        {"rows_scored": score_backlog(*job).count()}
        if options.only_unscored
        else vars(score_season(*job))
    )


def score_new(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Score the pitches that reached silver since the last run and append them."""
    model = Registry(namespace).resolve(options.alias)
    predictions = score_new_pitches(
        namespace, namespace.stream(SILVER_TABLE), model, options.season
    )
    table = namespace.qualified(STREAMED_PREDICTIONS_TABLE)
    return {
        "version": model.version,
        "predictions_table": table,
        "rows": predictions.count(),
    }


def monitor(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Refresh the profile and drift tables of a predictions table."""
    return _summarize_monitor(
        monitor_predictions(namespace, options.table, options.lookback_days)
    )


def run_all(namespace: Namespace, options: argparse.Namespace) -> dict:
    """Ingest, train, score and monitor, stopping at the first failure."""
    raw_folder = options.raw_folder or namespace.raw_folder
    chain = run_pipeline(
        namespace,
        raw_folder,
        options.train_season,
        options.season,
        _build_search(options),
    )
    stages = {
        "ingestion": vars(chain.ingestion),
        "training": vars(chain.training),
        "scoring": vars(chain.scoring),
    }
    return {**stages, "monitor": _summarize_monitor(chain.monitor)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("moundworks", description=__doc__)
    parser.add_argument(
        "--namespace",
        required=True,
        help="target of all tables: schema or catalog.schema",
    )
    parser.add_argument(
        "--location", help="folder of the namespace; by default in the Spark warehouse"
    )
    commands = parser.add_subparsers(required=True)
    parsers: dict[Command, argparse.ArgumentParser] = {}
    for command in (
        ingest,
        import_csv,
        attempts,
        explore,
        train,
        promote,
        score,
        score_new,
        monitor,
        run_all,
    ):
        parsers[command] = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    def option(
        name: str, takers: Sequence[Command], meaning: str, **settings: object
    ) -> None:
        for taker in takers:
            parsers[taker].add_argument(name, help=meaning, **settings)

    def flag(name: str, takers: Sequence[Command], meaning: str) -> None:
        option(name, takers, meaning, action="store_true")

    option(
        "--raw-folder",
        [ingest, run_all],
        "folder of season=*/*.json; by default in the namespace",
    )
    option("--files-per-batch", [ingest], "most files in one micro-batch", type=int)
    flag("--strict", [ingest], "fail on a broken file or an unreadable value")
    flag("--refresh", [ingest], "also keep a table with only each game's newest file")
    option("folder", [import_csv], "folder that holds the CSV files")
    flag("--keep-existing", [import_csv], "fail if the silver table exists")
    flag(
        "--canonical-types",
        [import_csv],
        "use the types of the pitch table instead of inferring them",
    )
    option(
        "--train-season",
        [attempts, explore, train, run_all],
        "season to fit on",
        type=int,
        default=TRAIN_SEASON,
    )
    testing = [attempts, explore, score, score_new, run_all]
    option(
        "--season",
        testing,
        "season to test on or to score",
        type=int,
        default=SCORING_SEASON,
    )
    option(
        "--trials",
        [explore],
        "recipes to try",
        type=int,
        default=DEVELOPMENT_SEARCH.trials,
    )
    option(
        "--trials",
        [train, run_all],
        "recipes to try",
        type=int,
        default=PRODUCTION_SEARCH.trials,
    )
    option(
        "--bins",
        [explore, train, run_all],
        "quantile bins per input in the tuned model",
        type=int,
        default=BINS,
    )
    flag(
        "--adaptive",
        [explore, train, run_all],
        "propose later trials from the errors of earlier ones",
    )
    option(
        "--environment",
        [train],
        "tag of the new version",
        choices=ENVIRONMENTS,
        default=ENVIRONMENTS[0],
    )
    flag("--candidate", [train], "register as a candidate and move no alias")
    option("version", [promote], "version that the alias shall name", type=int)
    option(
        "--alias", [train, promote, score, score_new], "model alias", default=CHAMPION
    )
    flag("--only-unscored", [score], "append predictions for pitches that have none")
    option("--table", [monitor], "predictions table", default=PREDICTIONS_TABLE)
    option(
        "--lookback-days",
        [monitor],
        "days that the first refresh covers",
        type=int,
        default=LOOKBACK_DAYS,
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moundworks").setLevel(logging.INFO)
    report = options.command(
        Namespace(build_session(), options.namespace, options.location), options
    )
    print(json.dumps(report, default=str))


def _build_search(options: argparse.Namespace) -> Search:
    return Search(options.trials, options.adaptive, bins=options.bins)


def _show(rows: DataFrame, *order: str) -> None:
    rows.orderBy(*order).show(MAX_DISPLAY_ROWS, truncate=False)


def _summarize_experiment(experiment: Experiment) -> dict:
    _show(
        experiment.runs().select("stage", "run_number", "fit_rows", "metrics"),
        "stage",
        "run_number",
    )
    return {"experiment_id": experiment.id, "files": experiment.path("")}


def _summarize_monitor(refreshed: Monitor) -> dict:
    refreshed.table_summary().show(MAX_DISPLAY_ROWS, truncate=False)
    drift = refreshed.drift_report()
    if drift is not None:
        drift.show(MAX_DISPLAY_ROWS, truncate=False)
    return {
        "profile_table": refreshed.namespace.qualified(refreshed.profile_table),
        "drift_table": (
            None
            if drift is None
            else refreshed.namespace.qualified(refreshed.drift_table)
        ),
    }
