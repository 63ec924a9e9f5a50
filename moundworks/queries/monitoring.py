"""Daily profile, quality and drift metrics for predictions, by model version and pitch type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moundworks.cluster import materialize
from moundworks.models.tuning import PRODUCTION_SEARCH, Search
from moundworks.operators import drift, profiles
from moundworks.operators.drift import DRIFT_KEY
from moundworks.operators.population import filter_fastballs
from moundworks.operators.profiles import COLUMN_KEY, WINDOW_KEY, MonitorSpec
from moundworks.plans.chain import run_pipeline
from moundworks.plans.monitoring import backfill_monitor, monitor_predictions
from moundworks.queries.tables import read_pitch_history, prediction_log
from moundworks.schema import ACTUAL, PREDICTED, SCORING_SEASON, TRAIN_SEASON
from moundworks.sources.namespace import Namespace
from moundworks.sources.parquet import read_table, stream_in_batches, stream_table
from moundworks.sources.raw_files import land_files
from moundworks.streaming.monitor import Monitor

_PREDICTION_LOG_TABLE = "prediction_log"
_SPEC = MonitorSpec()
_DRIFT_COLUMNS = ("previous_day", "delta_mean", "ks")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profiles of the numeric inputs, the prediction and the label."""
    return profiles.numeric_profile(_materialize_numeric_counts(spark, data_dir))


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns, using sketches to approximate quartiles and distinct counts."""
    return profiles.approximate_numeric_profile(
        profiles.numeric_sketches(prediction_log(spark, data_dir))
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and most frequent value of each string column."""
    return profiles.text_profile(
        profiles.text_value_counts(prediction_log(spark, data_dir), _SPEC.text_columns)
    )


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily regression metrics and count the rows that cannot be evaluated."""
    moments_df = profiles.window_moments(prediction_log(spark, data_dir))
    return profiles.window_metrics(moments_df).drop("n_rows", "mean_predicted")


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change in mean and Kolmogorov-Smirnov distance for each numeric column."""
    metric_columns = ("drift_type", "n_values", "n_previous", "delta_mean", "ks")
    return _compute_numeric_drift(spark, data_dir).select(*DRIFT_KEY, *metric_columns)


def numeric_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each numeric column against the previous day's deciles."""
    return _compute_numeric_drift(spark, data_dir).select(*DRIFT_KEY, "n_bins", "psi")


def numeric_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the day-over-day Kolmogorov-Smirnov distance from sketches."""
    return drift.approximate_numeric_drift(
        profiles.numeric_sketches(prediction_log(spark, data_dir))
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the pitch type and handedness distributions."""
    counts_df = materialize(
        profiles.text_value_counts(prediction_log(spark, data_dir), _SPEC.categories),
        "categories",
    )
    drift_df = drift.categorical_drift(counts_df, drift.day_pairs(counts_df))
    return drift_df.select(*DRIFT_KEY, "n_categories", "total_variation", "psi")


def season_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each numeric fastball input between the training and scoring seasons."""
    return drift.season_drift(
        filter_fastballs(read_pitch_history(spark, data_dir)),
        TRAIN_SEASON,
        SCORING_SEASON,
    )


def monitor_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a monitor on the prediction log, run its first refresh, and return the daily summary."""
    stream_df = stream_table(
        spark, data_dir, _PREDICTION_LOG_TABLE, bytes_per_batch=None
    )
    log_df = prediction_log(spark, data_dir)
    monitor = monitor_predictions(
        Namespace.fresh(spark, "monitor"),
        _PREDICTION_LOG_TABLE,
        arrivals=stream_df,
        stored=log_df,
    )
    return monitor.table_summary()


def monitor_refresh_stream(
    spark: SparkSession, data_dir: str, refreshes: int = 3
) -> DataFrame:
    """Stream the full prediction log into a monitor in batches and return the profile and drift metrics."""
    monitor = Monitor(
        Namespace.fresh(spark, "refreshes"), _PREDICTION_LOG_TABLE, lookback_days=None
    )
    monitor.refresh(
        stream_in_batches(spark, data_dir, _PREDICTION_LOG_TABLE, refreshes)
    )
    metric_columns = ("n_rows", "n_null", "min_value", "max_value", "mean_value")
    return monitor.numeric_history().select(
        *COLUMN_KEY, *metric_columns, *_DRIFT_COLUMNS
    )


def drift_across_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log as monthly overwrites and return the profile and drift history of the predictions."""
    monitor = backfill_monitor(
        Namespace.fresh(spark, "backfill"), prediction_log(spark, data_dir)
    )
    history_df = monitor.numeric_history().filter(col("column_name") == PREDICTED)
    return history_df.select(
        *WINDOW_KEY,
        "n_rows",
        col("mean_value").alias("mean_predicted"),
        *_DRIFT_COLUMNS,
    )


def feeds_to_monitoring(
    spark: SparkSession, data_dir: str, search: Search = PRODUCTION_SEARCH
) -> DataFrame:
    """Run ingestion, training, scoring and monitoring in a new namespace and return the first day's metrics."""
    namespace = Namespace.fresh(spark, "chain")
    land_files(read_table(spark, data_dir, "game_feeds"), namespace.raw_folder)
    result = run_pipeline(namespace, namespace.raw_folder, search=search)
    label_stats_df = result.monitor.numeric_history().filter(
        col("column_name") == ACTUAL
    )
    return (
        result.monitor.table_summary()
        .join(label_stats_df.select(*WINDOW_KEY, "mean_value"), list(WINDOW_KEY))
        .select(
            "slice_name",
            "model_version",
            lit(result.ingestion.silver_rows).cast("bigint").alias("silver_rows"),
            lit(result.training.rows_by_side.total())
            .cast("bigint")
            .alias("usable_rows"),
            "n_rows",
            col("mean_value").alias("mean_actual"),
            "mean_predicted",
            "rmse",
            "r2",
            lit(namespace.count(result.monitor.drift_table))
            .cast("bigint")
            .alias("drift_rows"),
        )
    )


def _materialize_numeric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        profiles.numeric_value_counts(prediction_log(spark, data_dir)), "tallies"
    )


def _compute_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    counts_df = _materialize_numeric_counts(spark, data_dir)
    return drift.numeric_drift(counts_df, drift.day_pairs(counts_df))
