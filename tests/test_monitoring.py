"""Tests for data profiles, drift metrics and monitor refreshes."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_dt_interval,
    sequence,
    sin,
    tan,
)

from moundworks.cluster import materialize
from moundworks.errors import MissingTableError
from moundworks.operators import drift, profiles
from moundworks.operators.profiles import COLUMN_KEY, MonitorSpec
from moundworks.plans.monitoring import monitor_predictions
from moundworks.queries import monitoring
from moundworks.schema import PREDICTIONS_TABLE
from moundworks.sources.namespace import Namespace
from tests.comparing import assert_matches_definition, run_sql_definition
from tests.rows import (
    column,
    day,
    prediction,
    make_predictions_df,
    random_predictions,
    collect_sorted_tuples,
)

SPEC = MonitorSpec()


@pytest.fixture(scope="module")
def log(spark):
    singleton_rows = [
        prediction(scored_at=day(9), model_version="9", spin_rate=None),
        prediction(model_version="11"),
    ]
    return materialize(
        make_predictions_df(
            spark, random_predictions(3_000, [0, 1, 5]) + singleton_rows
        ).repartition(3),
        "log",
    )


@pytest.fixture(scope="module")
def large_log_folder(log, tmp_path_factory):
    """Write the log plus two days of another model version whose cardinality far exceeds the sketch size."""
    replicated_df = log.limit(1).withColumn(
        "copy", explode(sequence(lit(1), lit(16 * profiles.SKETCH_SIZE)))
    )
    overrides = {
        "model_version": lit("12"),
        "scored_at": lit(day(0)) + make_dt_interval(col("copy") % 2),
        "release_speed": tan("copy") + col("copy") % 2,
        "spin_rate": F.round(sin("copy"), 1),
    }
    data_dir = tmp_path_factory.mktemp("tables")
    log.union(replicated_df.withColumns(overrides).drop("copy")).write.parquet(
        str(data_dir / "prediction_log.parquet")
    )
    return str(data_dir)


def key_of(row):
    return tuple(row[name] for name in COLUMN_KEY)


def test_numeric_metrics_are_exact_with_bucketed_windows(log):
    counts_df = materialize(profiles.numeric_value_counts(log), "tallies")
    tables = {"prediction_log": log}
    assert_matches_definition(
        profiles.numeric_profile(counts_df), "numeric_profile", tables
    )
    drift_df = materialize(
        drift.numeric_drift(counts_df, drift.day_pairs(counts_df)), "shifts"
    )
    assert_matches_definition(drift_df, "numeric_drift", tables)
    assert_matches_definition(drift_df, "numeric_drift_psi", tables)


def test_text_metrics_treat_null_and_empty_as_distinct_values(log):
    tables = {"prediction_log": log}
    text_counts_df, category_counts_df = (
        profiles.text_value_counts(log, columns)
        for columns in (SPEC.text_columns, SPEC.categories)
    )
    assert_matches_definition(
        profiles.text_profile(text_counts_df), "categorical_profile", tables
    )
    drift_df = drift.categorical_drift(
        category_counts_df, drift.day_pairs(category_counts_df)
    )
    assert_matches_definition(drift_df, "categorical_drift", tables)


def test_approximate_profiles_match_exact_within_tolerance(spark, large_log_folder):
    values_by_key = defaultdict(list)
    for row in run_sql_definition("monitored_numbers", large_log_folder):
        values_by_key[key_of(row)].append(row["measured"])
    approx_rows = monitoring.numeric_profile_approx(spark, large_log_folder).collect()
    assert sorted(map(key_of, approx_rows)) == sorted(values_by_key)
    for row in approx_rows:
        values = np.sort(
            [value for value in values_by_key[key_of(row)] if value is not None]
        )
        assert (row.n_rows, row.n_rows - row.n_null) == (
            len(values_by_key[key_of(row)]),
            len(values),
        )
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05)
        for name, quantile in profiles.QUARTILES.items():
            if len(values):
                ranks = 1 + np.flatnonzero(values == row[name])
                assert (
                    np.abs(ranks - quantile * len(values)).min()
                    <= 0.01 * len(values) + 1
                )
            else:
                assert row[name] is None


def test_approximate_ks_statistic_matches_exact_within_tolerance(
    spark, large_log_folder
):
    exact_by_key = {
        key_of(row): row
        for row in run_sql_definition("numeric_drift", large_log_folder)
    }
    approx_rows = monitoring.numeric_drift_approx(spark, large_log_folder).collect()
    assert sorted(map(key_of, approx_rows)) == sorted(exact_by_key)
    for row in approx_rows:
        expected = exact_by_key[key_of(row)]
        assert all(
            row[name] == expected[name]
            for name in ("previous_day", "n_values", "n_previous")
        )
        assert row.ks_estimate == pytest.approx(expected["ks"], abs=0.012)


def test_daily_windows_use_utc_regardless_of_session_time_zone(spark):
    auckland_session = spark.newSession()
    auckland_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    midnight = day(0.5)
    df = make_predictions_df(
        auckland_session,
        [
            prediction(scored_at=midnight - timedelta(microseconds=offset))
            for offset in (0, 1)
        ],
    )
    assert collect_sorted_tuples(profiles.window_moments(df), "window_day") == [
        (date(2025, 6, 1),),
        (date(2025, 6, 2),),
    ]


def test_incremental_refresh_matches_full_recompute_after_late_rows_and_failure(
    spark, namespace, monkeypatch
):
    initial_rows = random_predictions(400, [0, 3, 4, 5])
    late_rows = random_predictions(200, [0, 2], seed=1)
    namespace.write(make_predictions_df(spark, initial_rows), PREDICTIONS_TABLE)
    monitor = monitor_predictions(namespace)

    def list_last_day_files():
        tables = (monitor.profile_table, monitor.drift_table)
        return [
            path
            for table in tables
            for path in namespace.read(table).inputFiles()
            if "2025-06-06" in path
        ]

    def fail(*_):
        raise RuntimeError("stopped before the drift was written")

    original_files = list_last_day_files()
    namespace.append(make_predictions_df(spark, late_rows), PREDICTIONS_TABLE)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(drift, "numeric_drift", fail)
        monitor_predictions(namespace)
    assert not monitor_predictions(namespace).is_new
    monitor_predictions(namespace)

    tables = {"prediction_log": make_predictions_df(spark, initial_rows + late_rows)}
    assert_matches_definition(
        monitor.numeric_history(), "monitor_refresh_stream", tables
    )
    assert_matches_definition(monitor.table_summary(), "monitor_inference", tables)
    assert_matches_definition(
        monitor.drift_report().filter("n_categories > 0"), "categorical_drift", tables
    )
    assert original_files and list_last_day_files() == original_files


def test_overwrite_replaces_affected_days_for_all_versions_and_preserves_other_days(
    spark, namespace
):
    def make_predictions(days, seed, **overrides):
        return [row | overrides for row in random_predictions(60, days, seed)]

    retained_rows = make_predictions([0], 0) + make_predictions(
        [3], 1, model_version="11"
    )
    replaced_rows = make_predictions([1], 2) + make_predictions(
        [1], 3, model_version="11"
    )
    namespace.write(
        make_predictions_df(spark, retained_rows + replaced_rows), PREDICTIONS_TABLE
    )
    assert (
        monitor_predictions(namespace)
        .drift_report()
        .filter("model_version = '11'")
        .count()
    )

    rescored_rows = make_predictions([1], 5, model_version="9")
    late_rows = make_predictions([0], 6)
    for batch in (make_predictions([1], 4), rescored_rows):
        namespace.write(
            make_predictions_df(spark, batch), PREDICTIONS_TABLE, overwrite=True
        )
    namespace.append(make_predictions_df(spark, late_rows), PREDICTIONS_TABLE)
    monitor = monitor_predictions(namespace)
    tables = {
        "prediction_log": make_predictions_df(
            spark, retained_rows + rescored_rows + late_rows
        )
    }
    assert_matches_definition(monitor.table_summary(), "monitor_inference", tables)
    assert_matches_definition(
        monitor.numeric_history(), "monitor_refresh_stream", tables
    )
    assert_matches_definition(
        monitor.drift_report().filter("n_categories > 0"), "categorical_drift", tables
    )


@pytest.mark.parametrize(
    "query, table",
    [
        (monitoring.monitor_refresh_stream, "prediction_log"),
        (monitoring.drift_across_overwrites, PREDICTIONS_TABLE),
    ],
)
def test_monitor_queries_store_metrics_for_all_numeric_and_text_columns(
    spark, namespace, tmp_path, monkeypatch, query, table
):
    rows = [prediction(scored_at=day(offset)) for offset in (0, 1)]
    make_predictions_df(spark, rows).write.parquet(
        str(tmp_path / "prediction_log.parquet")
    )
    monkeypatch.setattr(Namespace, "fresh", lambda *_: namespace)
    query(spark, str(tmp_path))
    metric_dfs = (
        namespace.read(f"{table}_{suffix}") for suffix in ("profile", "drift")
    )
    profile_columns, drift_columns = (
        set(column(df, "column_name")) for df in metric_dfs
    )
    assert profile_columns == {":table", *SPEC.numeric_columns, *SPEC.text_columns}
    assert drift_columns == {*SPEC.numeric_columns, *SPEC.categories}


def test_initial_refresh_uses_thirty_day_lookback(spark, namespace):
    cutoff = day(-30)
    timestamps = {
        "latest": day(0),
        "on the edge": cutoff,
        "too old": cutoff - timedelta(microseconds=1),
    }
    rows = [
        prediction(model_version=name, scored_at=timestamp)
        for name, timestamp in timestamps.items()
    ]
    namespace.write(
        make_predictions_df(spark, rows).drop("vaa", "stand"), PREDICTIONS_TABLE
    )
    monitor = monitor_predictions(namespace)
    summary_df = monitor.table_summary().filter("slice_name = 'all'")
    assert collect_sorted_tuples(
        summary_df, "model_version", "n_rows", "previous_day"
    ) == [("latest", 1, None), ("on the edge", 1, None)]
    assert monitor.drift_report() is None


def test_monitor_rejects_missing_table_but_accepts_empty_table(spark, namespace):
    with pytest.raises(MissingTableError):
        monitor_predictions(namespace)
    namespace.write(make_predictions_df(spark, []), PREDICTIONS_TABLE)
    monitor = monitor_predictions(namespace)
    assert monitor.table_summary().isEmpty() and monitor.numeric_history().isEmpty()
