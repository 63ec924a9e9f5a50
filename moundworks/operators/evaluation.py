"""Regression metrics comparing predictions with actual outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    var_pop,
    when,
)

from moundworks.functions.values import nan_to_null
from moundworks.schema import ACTUAL, PREDICTED

OVERALL_SLICE = "all"
METRICS = ("rmse", "mae", "r2")


def is_labelled(predicted: str = PREDICTED, actual: str = ACTUAL) -> Column:
    """Return whether a row can be evaluated: neither its prediction nor its label is null or NaN."""
    return expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)"
            for name in (predicted, actual)
        )
    )


def with_overall_slice(sliced: DataFrame) -> DataFrame:
    """Add a copy of each row with `slice_name` set to 'all'. Intended for pre-aggregated rows."""
    return sliced.withColumn(
        "slice_name", explode(array(lit(OVERALL_SLICE), "slice_name"))
    )


def error_moments(predicted: str = PREDICTED, actual: str = ACTUAL) -> list[Column]:
    """Return the partial aggregates that all metrics are derived from. They can be stored and merged."""
    error = nan_to_null(actual) - nan_to_null(predicted)
    valid_actual = when(error.isNotNull(), nan_to_null(actual))
    return [
        count("*").alias("n_rows"),
        count(nan_to_null(predicted)).alias("n_predicted"),
        F.sum(nan_to_null(predicted)).alias("sum_predicted"),
        count(error).alias("n_labelled"),
        F.sum(error * error).alias("sum_squared_error"),
        F.sum(F.abs(error)).alias("sum_absolute_error"),
        F.sum(valid_actual).alias("sum_actual"),
        (var_pop(valid_actual) * count(error)).alias("actual_variation"),
        F.min(valid_actual).alias("min_actual"),
        F.max(valid_actual).alias("max_actual"),
    ]


def merged_moments() -> list[Column]:
    """Return aggregate expressions that merge the `error_moments` of several groups."""
    additive_columns = (
        "n_rows",
        "n_predicted",
        "sum_predicted",
        "n_labelled",
        "sum_squared_error",
        "sum_absolute_error",
        "sum_actual",
    )
    between_group_variation = expr(
        "sum(try_divide(pow(sum_actual, 2), n_labelled)) - try_divide(pow(sum(sum_actual), 2), sum(n_labelled))"
    )
    return [
        *(F.sum(name).alias(name) for name in additive_columns),
        (F.sum("actual_variation") + between_group_variation).alias("actual_variation"),
        F.min("min_actual").alias("min_actual"),
        F.max("max_actual").alias("max_actual"),
    ]


def with_metrics(moments: DataFrame) -> DataFrame:
    """Add `mean_predicted`, `rmse`, `mae` and `r2` columns computed from the moments.

    R-squared is null for fewer than two labelled rows. If the label is constant, it is 1 for a perfect fit and
    0 otherwise.
    """
    return moments.selectExpr(
        "*",
        "try_divide(sum_predicted, n_predicted) AS mean_predicted",
        "sqrt(try_divide(sum_squared_error, n_labelled)) AS rmse",
        "try_divide(sum_absolute_error, n_labelled) AS mae",
        """CASE WHEN n_labelled < 2 THEN NULL
                WHEN min_actual = max_actual THEN double(sum_absolute_error = 0)
                ELSE 1 - try_divide(sum_squared_error, actual_variation) END AS r2""",
    )


def regression_metrics(
    predictions: DataFrame,
    group_by: Sequence[str] = (),
    predicted: str = PREDICTED,
    actual: str = ACTUAL,
) -> DataFrame:
    """Compute total and labelled row counts, RMSE, MAE and R-squared, per group or overall, in one aggregation."""
    moments = predictions.groupBy(*group_by).agg(*error_moments(predicted, actual))
    return with_metrics(moments).select(*group_by, "n_rows", "n_labelled", *METRICS)


def prediction_grid(
    predictions: DataFrame, group_by: Sequence[str] = (), bins_per_run: int = 1000
) -> DataFrame:
    """Bin all labelled rows into a grid of counts small enough for a predicted vs. actual plot."""
    prediction_bin = floor(col(PREDICTED) * bins_per_run).alias("prediction_cell")
    return (
        predictions.filter(is_labelled())
        .groupBy(*group_by, ACTUAL, prediction_bin)
        .agg(count("*").alias("pitches"), avg(PREDICTED).alias("mean_predicted"))
    )
