"""Incrementally maintain profile and drift tables for a predictions table.

Each refresh reads only the rows added since the previous one and stores their aggregates under its
refresh ID. Using only the aggregates, it then recomputes the profile of the updated days and the drift
of those days and of any days compared against them. Every write replaces whole partitions, so retrying
an interrupted refresh is idempotent. Previously processed predictions are never rescanned.

Appended rows accumulate into their day's metrics. An overwrite replaces the metrics of the days it
contains, across all model versions, and leaves other days unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from moundworks.cluster import run_concurrently
from moundworks.errors import require_columns
from moundworks.functions.values import MICROS_PER_DAY, utc_day
from moundworks.operators import drift, profiles
from moundworks.operators.profiles import WINDOW_KEY, MonitorSpec
from moundworks.sources.namespace import Namespace
from moundworks.sources.published import OVERWRITE, WRITE_MODE, WRITE_NUMBER
from moundworks.storage import SharedPath

# The `column_name` of table-level profile rows, and the `log_type` of all profile rows.
WHOLE_TABLE = ":table"
INPUT_LOG = "INPUT"

LOOKBACK_DAYS = 30

_MOMENTS = "error_moments"
_NUMBERS = "numeric_tallies"
_TEXTS = "text_counts"


class Monitor:
    """Profile and drift monitor for the predictions table `table`, created on first use and then reused.

    The first run covers the `lookback_days` before the latest prediction, or the full history if None.
    Later runs process every new row, including late-arriving data. An existing monitor keeps its stored settings.
    """

    def __init__(
        self,
        namespace: Namespace,
        table: str,
        spec: MonitorSpec = MonitorSpec(),
        lookback_days: int | None = LOOKBACK_DAYS,
    ):
        self.namespace, self.table = namespace, table
        self.profile_table = f"{table}_profile"
        self.drift_table = f"{table}_drift"
        settings_path = SharedPath(
            namespace.spark, namespace.path("monitor-settings", f"{table}.json")
        )
        self.is_new = not settings_path.exists()
        if self.is_new:
            settings_path.write_json(
                {"columns": asdict(spec), "lookback_days": lookback_days}
            )
        settings = settings_path.read_json()
        tuple_fields = {
            name: tuple(value)
            for name, value in settings["columns"].items()
            if isinstance(value, list)
        }
        self.spec = replace(MonitorSpec(**settings["columns"]), **tuple_fields)
        self.lookback_days = settings["lookback_days"]

    def refresh(
        self, stream_df: DataFrame | None = None, snapshot_df: DataFrame | None = None
    ) -> None:
        """Process the table's new rows, running one refresh per micro-batch.

        For a table outside the namespace, pass `stream_df` and, if a lookback is set, a batch read as `snapshot_df`.
        """
        if stream_df is None:
            snapshot_df = self.namespace.read(self.table)
            stream_df = self.namespace.stream(
                self.table, bytes_per_batch=None, with_history=True
            )
        require_columns(stream_df, self.spec.columns, "the monitor")
        if self.lookback_days is not None and not self.namespace.has_finished_a_batch(
            self.profile_table
        ):
            stream_df = filter_to_lookback(
                stream_df, snapshot_df, self.spec.timestamp, self.lookback_days
            )
        metadata_columns = [
            name for name in (WRITE_NUMBER, WRITE_MODE) if name in stream_df.columns
        ]
        monitored_df = stream_df.select(*self.spec.columns, *metadata_columns)
        self.namespace.for_each_batch(monitored_df, self.profile_table, self.absorb)

    def absorb(self, batch_df: DataFrame, refresh_id: int) -> None:
        """Store the aggregates of `batch_df` under `refresh_id` and update the profile and drift tables."""
        batch_df, overwritten_days = self._without_overwritten(batch_df)
        summaries = {
            _MOMENTS: profiles.window_moments(batch_df, self.spec).withColumn(
                "replaces", _is_in_days(overwritten_days)
            ),
            _NUMBERS: profiles.numeric_value_counts(batch_df, self.spec),
        }
        if self.spec.text_columns:
            summaries[_TEXTS] = profiles.text_value_counts(
                batch_df, self.spec.text_columns, self.spec
            )
        spark = self.namespace.spark
        run_concurrently(
            spark,
            [
                partial(self._store, refresh_id, *summary)
                for summary in summaries.items()
            ],
        )

        # Safe to collect: one row per calendar day, regardless of data volume.
        by_day = self.namespace.read(f"{self.table}_{_MOMENTS}").groupBy("window_day")
        daily_refreshes = by_day.agg(
            F.max("refresh"), F.max(when(col("replaces"), col("refresh")))
        ).collect()
        updated_days = {
            day for day, latest_id, _ in daily_refreshes if latest_id == refresh_id
        }
        is_current = col("refresh") >= _lookup_by_day(
            {
                day: overwrite_id
                for day, _, overwrite_id in daily_refreshes
                if overwrite_id
            },
            col("window_day"),
        )
        run_concurrently(
            spark,
            [
                partial(self._profile, is_current, updated_days),
                partial(self._drift, is_current, updated_days, overwritten_days),
            ],
        )

    def table_summary(self) -> DataFrame:
        """Return the table-level profile rows, each with the `previous_day` used as its drift baseline."""
        summary_df = self.namespace.read(self.profile_table).filter(
            (col("column_name") == WHOLE_TABLE) & (col("log_type") == INPUT_LOG)
        )
        baselines_df = (
            self._drift_or_empty().select(*WINDOW_KEY, "previous_day").distinct()
        )
        metric_columns = ("n_rows", "n_labelled", "mean_predicted", "rmse", "mae", "r2")
        return (
            summary_df.select(*WINDOW_KEY, "column_name", "log_type", *metric_columns)
            .join(baselines_df, list(WINDOW_KEY), "left")
            .orderBy(*WINDOW_KEY)
        )

    def numeric_history(self) -> DataFrame:
        """Return each numeric column's profile with its drift metrics, which are null on the first day."""
        profile_df = self.namespace.read(self.profile_table)
        drift_df = self._drift_or_empty().select(
            *drift.DRIFT_KEY, "delta_mean", "ks", "psi"
        )
        numeric_df = profile_df.filter(
            col("column_name").isin(*self.spec.numeric_columns)
        )
        return numeric_df.join(drift_df, list(profiles.COLUMN_KEY), "left")

    def drift_report(self) -> DataFrame | None:
        """Return day-over-day drift by day, column and version, or None until there are two days to compare."""
        if not self.namespace.exists(self.drift_table):
            return None
        consecutive_df = self.namespace.read(self.drift_table).filter(
            col("drift_type") == drift.CONSECUTIVE
        )
        return consecutive_df.orderBy(
            "window_day", "column_name", "model_version", "slice_name"
        )

    def _without_overwritten(self, df: DataFrame) -> tuple[DataFrame, set[date]]:
        """Drop rows whose day is overwritten later in the batch. Return the remaining rows and the overwritten days."""
        if WRITE_MODE not in df.columns:
            return df, set()
        day_col = utc_day(self.spec.timestamp)
        last_overwrites = dict(
            df.filter(col(WRITE_MODE) == OVERWRITE)
            .groupBy(day_col)
            .max(WRITE_NUMBER)
            .collect()
        )
        return df.filter(
            col(WRITE_NUMBER) >= _lookup_by_day(last_overwrites, day_col)
        ), set(last_overwrites)

    def _store(self, refresh_id: int, summary_type: str, summary_df: DataFrame) -> None:
        tagged_df = summary_df.withColumn("refresh", lit(refresh_id))
        table = f"{self.table}_{summary_type}"
        if summary_type == _MOMENTS:
            # Not partitioned by day: moments have one row per window, and every refresh reads all days.
            self.namespace.replace_partitions(tagged_df, table, ["refresh"])
        else:
            rebalanced_df = tagged_df.hint("rebalance", "window_day")
            self.namespace.replace_partitions(
                rebalanced_df, table, ["window_day", "refresh"]
            )

    def _summaries(self, summary_type: str, wanted: Column) -> DataFrame:
        return self.namespace.read(f"{self.table}_{summary_type}").filter(wanted)

    def _profile(self, is_current: Column, updated_days: set[date]) -> None:
        read_summary = partial(
            self._summaries, wanted=is_current & _is_in_days(updated_days)
        )
        profile_df = profiles.window_metrics(read_summary(_MOMENTS)).withColumn(
            "column_name", lit(WHOLE_TABLE)
        )
        profile_df = profile_df.unionByName(
            profiles.numeric_profile(read_summary(_NUMBERS)), allowMissingColumns=True
        )
        if self.spec.text_columns:
            profile_df = profile_df.unionByName(
                profiles.text_profile(read_summary(_TEXTS)), allowMissingColumns=True
            )
        self._replace_days(
            profile_df.withColumn("log_type", lit(INPUT_LOG)),
            self.profile_table,
            updated_days,
        )

    def _drift(
        self, is_current: Column, updated_days: set[date], overwritten_days: set[date]
    ) -> None:
        pairs_df = drift.day_pairs(self._summaries(_MOMENTS, is_current))
        day_pairs = pairs_df.select("window_day", "previous_day").distinct().collect()
        stale_days = updated_days | {
            day for day, previous_day in day_pairs if previous_day in updated_days
        }
        if overwritten_days and self.namespace.exists(self.drift_table):
            # An overwrite can remove a model version from a day that served as a later day's baseline.
            dependent_df = self.namespace.read(self.drift_table).filter(
                col("previous_day").isin(*overwritten_days)
            )
            stale_days |= {
                day for day, in dependent_df.select("window_day").distinct().collect()
            }
        days_to_recompute = stale_days & {day for day, _ in day_pairs}
        self.namespace.clear_days(
            self.drift_table, "window_day", stale_days - days_to_recompute
        )
        if not days_to_recompute:
            return
        days_to_read = days_to_recompute | {
            previous_day for day, previous_day in day_pairs if day in days_to_recompute
        }
        read_summary = partial(
            self._summaries, wanted=is_current & _is_in_days(days_to_read)
        )
        pairs_df = pairs_df.filter(_is_in_days(days_to_recompute))
        drift_df = drift.numeric_drift(read_summary(_NUMBERS), pairs_df)
        if self.spec.categories:
            categories_df = read_summary(_TEXTS).filter(
                col("column_name").isin(*self.spec.categories)
            )
            drift_df = drift_df.unionByName(
                drift.categorical_drift(categories_df, pairs_df),
                allowMissingColumns=True,
            )
        self._replace_days(drift_df, self.drift_table, days_to_recompute)

    def _replace_days(self, df: DataFrame, table: str, days: Collection[date]) -> None:
        num_partitions = min(
            self.namespace.spark.sparkContext.defaultParallelism, max(len(days), 1)
        )
        self.namespace.replace_partitions(
            df.repartition(num_partitions, "window_day"), table, ["window_day"]
        )

    def _drift_or_empty(self) -> DataFrame:
        if self.namespace.exists(self.drift_table):
            return self.namespace.read(self.drift_table)
        column_types = {
            "previous_day": "date",
            "delta_mean": "double",
            "ks": "double",
            "psi": "double",
        }
        empty_df = (
            self.namespace.read(self.profile_table)
            .select(*profiles.COLUMN_KEY)
            .limit(0)
        )
        return empty_df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
        )


def filter_to_lookback(
    df: DataFrame, snapshot_df: DataFrame, timestamp_col: str, days: int
) -> DataFrame:
    """Keep rows at most `days` days older than the latest in `snapshot_df`. The literal cutoff allows predicate pushdown."""
    latest_micros = snapshot_df.agg(unix_micros(F.max(timestamp_col))).first()[0] or 0
    return df.filter(
        col(timestamp_col)
        >= timestamp_micros(lit(latest_micros - days * MICROS_PER_DAY))
    )


def _lookup_by_day(values_by_day: Mapping[date, int], day_col: Column) -> Column:
    """Look up `day_col` in `values_by_day`, defaulting to 0."""
    map_entries = ", ".join(
        f"DATE '{day}', {value}" for day, value in values_by_day.items()
    )
    return (
        zeroifnull(try_element_at(expr(f"map({map_entries})"), day_col))
        if values_by_day
        else lit(0)
    )


def _is_in_days(days: Collection[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"window_day IN ({date_literals})") if days else lit(False)
