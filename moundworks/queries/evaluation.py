"""Evaluation and feature attribution queries for logged predictions and registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moundworks.operators import attribution, evaluation, scoring, summaries
from moundworks.operators.calibration import (
    approximate_calibration_curve,
    calibration_curve,
)
from moundworks.operators.population import build_training_features
from moundworks.queries.tables import (
    load_aliased_models,
    load_champion,
    read_pitch_history,
    prediction_log,
)
from moundworks.schema import SCORING_SEASON, TRAIN_SEASON


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared of the logged predictions for each model version."""
    return evaluation.regression_metrics(
        prediction_log(spark, data_dir), ["model_version"]
    )


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each model version's logged predictions and actuals into a grid of counts for plotting."""
    return evaluation.prediction_grid(
        prediction_log(spark, data_dir), ["model_version"]
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact calibration curve for each logged model version."""
    return calibration_curve(prediction_log(spark, data_dir), ["model_version"])


def calibration_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one calibration curve over the full prediction log using approximate decile boundaries."""
    return approximate_calibration_curve(prediction_log(spark, data_dir))


def champion_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's calibration curve on the holdout season."""
    return calibration_curve(
        scoring.materialize_predictions(
            _load_holdout_features(spark, data_dir),
            load_champion(spark, data_dir).model,
        )
    )


def compare_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all aliased model versions on the same holdout season to inform promotion decisions."""
    return scoring.compare_models(
        _load_holdout_features(spark, data_dir), load_aliased_models(spark, data_dir)
    )


def promotion_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each aliased challenger significantly outperforms the champion on the holdout season."""
    return scoring.compare_paired_errors(
        _load_holdout_features(spark, data_dir), load_aliased_models(spark, data_dir)
    )


def pitcher_rating_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the champion's pitcher ratings correlate with next-season performance."""
    scored_df = scoring.with_prediction(
        build_training_features(read_pitch_history(spark, data_dir)),
        load_champion(spark, data_dir).model,
    )
    return summaries.compute_rating_correlations(
        scored_df, TRAIN_SEASON, SCORING_SEASON
    )


def rescore_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the logged inputs with the champion and report the change in predictions and error."""
    return scoring.compare_with_logged(
        prediction_log(spark, data_dir), load_champion(spark, data_dir).model
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for each of the champion's holdout predictions."""
    return _explain_champion(spark, data_dir).per_pitch()


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the champion's features by mean absolute Shapley value on the holdout season."""
    return _explain_champion(spark, data_dir).importance()


def pitcher_prediction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean signed feature contributions to the champion's predictions for each pitcher."""
    return _explain_champion(spark, data_dir).per_pitcher()


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the champion's holdout error when each input is permuted across pitches."""
    return attribution.permutation_importance(
        _load_holdout_features(spark, data_dir), load_champion(spark, data_dir).model
    )


def shapley_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input's Shapley value for every holdout prediction using model-agnostic sampling."""
    return attribution.sampled_contributions(
        _load_holdout_features(spark, data_dir), load_champion(spark, data_dir).model
    )


def _load_holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_features(read_pitch_history(spark, data_dir), SCORING_SEASON)


def _explain_champion(spark: SparkSession, data_dir: str) -> attribution.Explanation:
    return attribution.explain(
        _load_holdout_features(spark, data_dir), load_champion(spark, data_dir).model
    )
