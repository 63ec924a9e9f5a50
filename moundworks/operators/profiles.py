"""Daily profiles of a prediction table, per model version and slice.

The rows are read once and reduced to mergeable aggregates: value counts and error moments. All
exact metrics are derived from these, so late-arriving rows only append aggregates, and history is
preserved when the predictions themselves are overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nvl,
    posexplode,
    struct,
    when,
    xxhash64,
)

from moundworks.functions.values import utc_day, nan_to_null
from moundworks.operators.evaluation import (
    error_moments,
    merged_moments,
    with_metrics,
    with_overall_slice,
)
from moundworks.operators.tallies import describe, quantile, tally
from moundworks.schema import ACTUAL, HAND_INPUTS, NUMERIC_INPUTS, PREDICTED

WINDOW_KEY = ("window_day", "model_version", "slice_name")
COLUMN_KEY = (*WINDOW_KEY, "column_name")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# KLL quantile sketch size. The typical rank error is 0.1% of the row count.
SKETCH_SIZE = 1600


@dataclass(frozen=True)
class MonitorSpec:
    """Column roles for a table of regression predictions. Windows are UTC days."""

    prediction: str = PREDICTED
    label: str = ACTUAL
    timestamp: str = "scored_at"
    model: str = "model_version"
    slice_by: str = "pitch_type"
    numeric_inputs: tuple[str, ...] = NUMERIC_INPUTS
    categories: tuple[str, ...] = ("pitch_type", *HAND_INPUTS)
    other_texts: tuple[str, ...] = ("pitcher_name", "model_alias")

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return (*self.numeric_inputs, self.prediction, self.label)

    @property
    def text_columns(self) -> tuple[str, ...]:
        """All text columns to profile. Drift is measured only for `categories`."""
        return (*self.categories, *self.other_texts)

    @property
    def columns(self) -> tuple[str, ...]:
        keys = (self.timestamp, self.model, self.slice_by)
        return tuple(dict.fromkeys((*keys, *self.numeric_columns, *self.text_columns)))

    def limited_to(self, columns: Sequence[str]) -> MonitorSpec:
        """Return a copy of the spec with its numeric inputs and text columns restricted to `columns`."""
        groups = {
            field: getattr(self, field)
            for field in ("numeric_inputs", "categories", "other_texts")
        }
        return replace(
            self,
            **{
                field: tuple(name for name in names if name in columns)
                for field, names in groups.items()
            },
        )

    def window_key(self) -> list[Column]:
        return [
            utc_day(self.timestamp).alias("window_day"),
            col(self.model).cast("string").alias("model_version"),
            col(self.slice_by).cast("string").alias("slice_name"),
        ]


def numeric_value_counts(
    predictions: DataFrame, spec: MonitorSpec = MonitorSpec()
) -> DataFrame:
    """Return value counts per window and numeric column, in the format produced by `tally`."""
    return tally(
        predictions.select(*spec.window_key(), *spec.numeric_columns),
        WINDOW_KEY,
        spec.numeric_columns,
    )


def text_value_counts(
    predictions: DataFrame, columns: Sequence[str], spec: MonitorSpec = MonitorSpec()
) -> DataFrame:
    """Return the count (`n`) of each `value` per window for each of the text `columns`."""
    column_names = lit(list(columns)).cast("array<string>")
    text_values = array(*(col(name).cast("string") for name in columns)).cast(
        "array<string>"
    )
    return (
        predictions.select(*spec.window_key(), text_values.alias("texts"))
        .select(*WINDOW_KEY, posexplode("texts").alias("position", "value"))
        .groupBy(*WINDOW_KEY, "position", "value")
        .agg(count("*").alias("n"))
        .select(
            *WINDOW_KEY,
            get(column_names, "position").alias("column_name"),
            "value",
            "n",
        )
    )


def window_moments(
    predictions: DataFrame, spec: MonitorSpec = MonitorSpec()
) -> DataFrame:
    """Compute the moments of the prediction errors per window."""
    return predictions.groupBy(*spec.window_key()).agg(
        *error_moments(spec.prediction, spec.label)
    )


def numeric_profile(value_counts: DataFrame) -> DataFrame:
    """Compute counts, range, mean, standard deviation and exact quartiles from stored `numeric_value_counts`."""
    return describe(
        value_counts, COLUMN_KEY, grids=[4], regroup=with_overall_slice
    ).select(
        *COLUMN_KEY,
        (col("n_values") + col("n_null")).alias("n_rows"),
        "n_null",
        "n_distinct",
        array_min("marks.mark").alias("min_value"),
        array_max("marks.mark").alias("max_value"),
        "mean_value",
        "std_value",
        *(
            quantile(quartile, 4).alias(name)
            for quartile, name in enumerate(QUARTILES, 1)
        ),
    )


def numeric_sketches(
    predictions: DataFrame, spec: MonitorSpec = MonitorSpec()
) -> DataFrame:
    """Build KLL (`ranks`) and HLL (`distinct`) sketches per window and numeric column.

    `n_rows` and `n_values` are exact. Only sketches are shuffled, and the overall slice is built by
    merging the per-slice sketches.
    """

    def sketch_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            kll_sketch_agg_double(name, SKETCH_SIZE).alias("ranks"),
            hll_sketch_agg(when(isnotnull(name), xxhash64(name))).alias("distinct"),
        )

    return (
        predictions.select(
            *spec.window_key(),
            *(nan_to_null(name).alias(name) for name in spec.numeric_columns),
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            count("*").alias("n_rows"),
            array(*map(sketch_column, spec.numeric_columns)).alias("columns"),
        )
        .select(*WINDOW_KEY, "n_rows", inline("columns"))
        .transform(with_overall_slice)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            kll_merge_agg_double("ranks", SKETCH_SIZE).alias("ranks"),
            hll_union_agg("distinct").alias("distinct"),
        )
    )


def approximate_quantiles(probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles for a `numeric_sketches` row, or null if it has no values."""
    probability_array = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return when(
        col("n_values") > 0, kll_sketch_get_quantile_double("ranks", probability_array)
    )


def approximate_numeric_profile(sketches: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate quartiles and distinct counts from `numeric_sketches`."""
    return sketches.withColumn(
        "quartiles", approximate_quantiles(list(QUARTILES.values()))
    ).select(
        *COLUMN_KEY,
        "n_rows",
        (col("n_rows") - col("n_values")).alias("n_null"),
        hll_sketch_estimate("distinct").alias("n_distinct"),
        *(get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)),
    )


def text_profile(value_counts: DataFrame) -> DataFrame:
    """Compute null counts, distinct counts and the mode (lowest value on ties) from `text_value_counts`."""
    value, n = col("value"), col("n")
    mode = F.min(when(value.isNotNull(), struct((-n).alias("rarity"), value)))
    return (
        with_overall_slice(value_counts)
        .groupBy(*COLUMN_KEY, "value")
        .agg(F.sum(n).alias("n"))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(value.isNull(), n).otherwise(0)).alias("n_null"),
            count(value).alias("n_distinct"),
            mode["value"].alias("top_value"),
            nvl(-mode["rarity"], lit(0)).alias("top_count"),
        )
    )


def window_metrics(moments: DataFrame) -> DataFrame:
    """Compute row counts, mean prediction, RMSE, MAE and R-squared per window from `window_moments`."""
    merged = with_overall_slice(moments).groupBy(*WINDOW_KEY).agg(*merged_moments())
    n_unlabelled = (col("n_rows") - col("n_labelled")).alias("n_unlabelled")
    return with_metrics(merged).select(
        *WINDOW_KEY,
        "n_rows",
        "n_labelled",
        n_unlabelled,
        "mean_predicted",
        "rmse",
        "mae",
        "r2",
    )
