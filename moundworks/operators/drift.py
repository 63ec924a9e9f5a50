"""Day-over-day prediction drift metrics, per model version and slice.

The previous day is the latest earlier day with rows for that version and slice, regardless of gaps. The first
day has no drift rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    greatest,
    lag,
    least,
    lit,
    ln,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from moundworks.cluster import broadcast_if_small, materialize
from moundworks.functions.values import floor_div
from moundworks.operators.evaluation import with_overall_slice
from moundworks.operators.profiles import COLUMN_KEY, WINDOW_KEY, approximate_quantiles
from moundworks.operators.tallies import Regrouping, tally, with_ranks
from moundworks.schema import NUMERIC_INPUTS

CONSECUTIVE = "CONSECUTIVE"
DRIFT_KEY = (*COLUMN_KEY, "previous_day")

# The population stability index (PSI) uses decile bins, with a minimum fraction to handle empty bins.
PSI_BINS = 10
MIN_BIN_FRACTION = 0.0001

# Number of quantiles used to approximate a day's distribution when estimating the KS distance.
SKETCH_STEPS = 100


def day_pairs(summaries: DataFrame) -> DataFrame:
    """Pair each window of per-slice `summaries` with its `previous_day`, dropping windows that have none.

    The result is materialized for use in joins.
    """
    day_window = Window.partitionBy("model_version", "slice_name").orderBy("window_day")
    window_keys = with_overall_slice(summaries.select(*WINDOW_KEY)).distinct()
    pairs = window_keys.withColumn("previous_day", lag("window_day").over(day_window))
    return broadcast_if_small(
        pairs.filter(col("previous_day").isNotNull()), "day-pairs"
    )


def numeric_drift(value_counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Run `compare_distributions` on materialized `numeric_value_counts` for some or all of their `day_pairs`."""
    drift = compare_distributions(
        value_counts, DRIFT_KEY, partial(_assign_comparison_sides, pairs=pairs)
    )
    return drift.withColumn("drift_type", lit(CONSECUTIVE))


def season_drift(
    pitches: DataFrame,
    earlier: int,
    later: int,
    columns: Sequence[str] = NUMERIC_INPUTS,
) -> DataFrame:
    """Run `compare_distributions` on `columns` between two seasons, overall and by pitch type."""
    side = when(col("season") == later, 0).otherwise(1).alias("side")
    season_pitches = pitches.filter(col("season").isin(earlier, later))
    season_pitches = season_pitches.select(
        side, col("pitch_type").alias("slice_name"), *columns
    )
    value_counts = materialize(
        tally(season_pitches, ["side", "slice_name"], columns), "tallies"
    )
    return compare_distributions(
        value_counts, ["slice_name", "column_name"], with_overall_slice
    )


def compare_distributions(
    value_counts: DataFrame, keys: Sequence[str], regroup: Regrouping
) -> DataFrame:
    """Compute the exact change in mean, Kolmogorov-Smirnov distance and PSI for each group.

    After `regroup`, value counts with `side` 0 (current) are compared against side 1 (baseline). The PSI bins
    are right-closed, with the distinct deciles of the baseline as edges.
    """
    sides = {
        day: when(col("side") == side, col("n")).otherwise(0)
        for side, day in enumerate(("now", "before"))
    }
    ranked = with_ranks(value_counts, keys, sides, regroup)

    has_value = col("value").isNotNull()
    current_cdf, previous_cdf = (
        try_divide(col(f"{day}_below") + col(day), f"{day}_total") for day in sides
    )
    deciles_below = floor_div(
        col("before_below") * PSI_BINS, greatest("before_total", lit(1))
    )
    bins = ranked.groupBy(
        *keys, when(has_value, least(deciles_below, lit(PSI_BINS - 1))).alias("bin")
    ).agg(
        F.max("now_total").alias("n_values"),
        F.max("before_total").alias("n_previous"),
        F.max(col("now_mean") - col("before_mean")).alias("delta_mean"),
        F.max(when(has_value, F.abs(current_cdf - previous_cdf))).alias("ks"),
        *(F.sum(when(has_value, col(day))).alias(day) for day in sides),
    )

    is_comparable = F.max("ks").isNotNull()
    n_bin_edges = count(when((col("bin") < PSI_BINS - 1) & (col("before") > 0), 1))
    bin_psi = _psi_term(
        try_divide("now", "n_values"), try_divide("before", "n_previous")
    )
    return bins.groupBy(*keys).agg(
        *(
            F.max(name).alias(name)
            for name in ("n_values", "n_previous", "delta_mean", "ks")
        ),
        when(is_comparable, n_bin_edges + 1).cast("int").alias("n_bins"),
        when(is_comparable, F.sum(bin_psi)).alias("psi"),
    )


def approximate_numeric_drift(sketches: DataFrame) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance from `numeric_sketches`.

    The error is bounded by one quantile step plus the rank errors of both days' sketches.
    """
    quantiles = approximate_quantiles(
        [step / SKETCH_STEPS for step in range(1, SKETCH_STEPS + 1)]
    )
    day_window = Window.partitionBy(
        "model_version", "slice_name", "column_name"
    ).orderBy("window_day")
    lag_columns = {
        "previous_day": "window_day",
        "n_previous": "n_values",
        "before": "now",
    }
    return (
        sketches.select(*COLUMN_KEY, "n_values", quantiles.alias("now"))
        .withColumns(
            {name: lag(source).over(day_window) for name, source in lag_columns.items()}
        )
        .filter(col("previous_day").isNotNull())
        .withColumn(
            "ks_estimate",
            _max_cumulative_count_gap(col("now"), col("before")) / SKETCH_STEPS,
        )
        .select(*DRIFT_KEY, "n_values", "n_previous", "ks_estimate")
    )


def categorical_drift(value_counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the total variation distance and PSI of categorical values, treating null as its own category.

    Expects materialized `text_value_counts` and some or all of their `day_pairs`.
    """

    def sum_side_counts(side: int) -> Column:
        return F.sum(when(col("side") == side, col("n")).otherwise(0))

    categories = _assign_comparison_sides(value_counts, pairs).groupBy(
        *DRIFT_KEY, "value"
    )
    categories = categories.agg(
        sum_side_counts(0).alias("now"), sum_side_counts(1).alias("before")
    )
    window = Window.partitionBy(*DRIFT_KEY)
    current_fraction = col("now") / col("n_values")
    previous_fraction = col("before") / col("n_previous")
    return (
        categories.withColumns(
            {
                "n_values": F.sum("now").over(window),
                "n_previous": F.sum("before").over(window),
            }
        )
        .groupBy(*DRIFT_KEY, "n_values", "n_previous")
        .agg(
            lit(CONSECUTIVE).alias("drift_type"),
            count("*").alias("n_categories"),
            (F.sum(F.abs(current_fraction - previous_fraction)) / 2).alias(
                "total_variation"
            ),
            F.sum(_psi_term(current_fraction, previous_fraction)).alias("psi"),
        )
    )


def _assign_comparison_sides(summaries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign each summary to its own day's comparison as `side` 0 and to the next day's as side 1."""

    def join_key(day_column: str) -> Column:
        # A struct key makes the join null-safe for versions and slices.
        return struct(col(day_column).alias("day"), "model_version", "slice_name")

    sides = pairs.select(
        "*",
        posexplode(array(join_key("window_day"), join_key("previous_day"))).alias(
            "side", "of"
        ),
    )
    keyed_summaries = (
        with_overall_slice(summaries)
        .withColumn("of", join_key("window_day"))
        .drop(*WINDOW_KEY)
    )
    return keyed_summaries.join(sides, "of").drop("of")


def _psi_term(now: Column, before: Column) -> Column:
    """Return one bin's contribution to the PSI, given its current and previous fractions."""
    now, before = (
        greatest(fraction, lit(MIN_BIN_FRACTION)) for fraction in (now, before)
    )
    return (now - before) * ln(now / before)


def _max_cumulative_count_gap(now: Column, before: Column) -> Column:
    """Return the maximum absolute difference, over all x, between two arrays' counts of elements <= x."""

    def to_steps(values: Column, direction: int) -> Column:
        return transform(
            values,
            lambda value: struct(value.alias("at"), lit(direction).alias("step")),
        )

    def make_state(value: Column, gap: Column, max_gap: Column) -> Column:
        return struct(value.alias("at"), gap.alias("lead"), max_gap.alias("widest"))

    def update_state(acc: Column, point: Column) -> Column:
        # Only evaluate the gap once all steps tied at the same value have been applied.
        completed_gap = when(point["at"] > acc["at"], F.abs(acc["lead"]))
        return make_state(
            point["at"],
            acc["lead"] + point["step"],
            greatest(acc["widest"], completed_gap),
        )

    points = sort_array(concat(to_steps(now, 1), to_steps(before, -1)))
    return aggregate(
        points, make_state(lit(None).cast("double"), lit(0), lit(0)), update_state
    )["widest"]
