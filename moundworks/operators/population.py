"""Select the pitches used for model training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct
from pyspark.sql.types import NumericType

from moundworks.errors import NoRowsError, require_columns
from moundworks.functions.values import (
    count_where,
    all_present,
    count_true,
    is_missing,
    is_nan,
)
from moundworks.schema import FASTBALL_TYPES, MODEL_INPUTS, TARGET


def filter_fastballs(pitches: DataFrame, season: int | None = None) -> DataFrame:
    """Return the fastballs to score for one or all seasons, including rows with missing values."""
    require_columns(pitches, ["pitch_type", "season"], "choosing fastballs")
    fastballs = pitches.filter(col("pitch_type").isin(*FASTBALL_TYPES))
    return fastballs if season is None else fastballs.filter(col("season") == season)


def build_training_features(
    pitches: DataFrame, season: int | None = None, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the training data: fastballs with all `inputs` and the target present, with the target cast to double."""
    required_columns = [*inputs, TARGET]
    require_columns(pitches, required_columns, "modelling")
    target_type = pitches.schema[TARGET].dataType
    if not isinstance(target_type, NumericType):
        raise TypeError(
            f"The label {TARGET} must be numeric but is {target_type.simpleString()}."
        )
    complete_fastballs = filter_fastballs(pitches, season).filter(
        all_present(pitches, required_columns)
    )
    return complete_fastballs.withColumn(TARGET, col(TARGET).cast("double"))


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return `df`, or raise `NoRowsError` if it is empty. The check stops at the first row."""
    if df.isEmpty():
        raise NoRowsError(f"There are no {description}.")
    return df


def count_incomplete_inputs(
    pitches: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Count fastballs with missing values per season and column. Training drops these rows; scoring keeps them."""
    missing_conditions = {name: is_missing(pitches, name) for name in (*inputs, TARGET)}
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("fastballs"),
            count_where(col("gaps") == 0).alias("complete_rows"),
            count_where(isnull(name)).alias("n_null"),
            count_where(is_nan(pitches, name)).alias("n_nan"),
            count_where(is_value_missing & (col("gaps") == 1)).alias("n_only"),
        )
        for name, is_value_missing in missing_conditions.items()
    ]
    return (
        filter_fastballs(pitches)
        .withColumn("gaps", count_true(missing_conditions.values()))
        .groupBy("season")
        .agg(array(*column_stats).alias("columns"))
        .select("season", inline("columns"))
    )
