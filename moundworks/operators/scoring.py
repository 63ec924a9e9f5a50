"""Distributed model scoring. Scoring needs no shuffle and supports streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from moundworks.cluster import broadcast_if_small, materialize
from moundworks.errors import require_columns
from moundworks.functions.values import count_where, all_present, count_true, is_missing
from moundworks.models.model import Model, TreeModel, feature_matrix
from moundworks.models.registry import CHAMPION, AliasedModel
from moundworks.operators import evaluation
from moundworks.schema import (
    ACTUAL,
    IDENTITY_COLUMNS,
    MODEL_INPUTS,
    PITCH_KEY,
    PREDICTED,
    TARGET,
)

_Z_95 = 1.96


def with_prediction(df: DataFrame, model: Model) -> DataFrame:
    """Add the model's prediction and the actual value taken from the label column."""
    require_columns(df, [TARGET], "the actual run value")
    return df.withColumns(
        {PREDICTED: model.prediction(df), ACTUAL: col(TARGET).try_cast("double")}
    )


def materialize_predictions(df: DataFrame, model: Model) -> DataFrame:
    """Materialize each row's predicted and actual values so downstream steps can reuse them."""
    return materialize(with_prediction(df, model).select(PREDICTED, ACTUAL), "pairs")


def compute_model_metrics(
    df: DataFrame, model: Model, prefix: str
) -> dict[str, float | None]:
    """Return the model's metrics on `df` as `<prefix>_rmse`, `<prefix>_mae` and `<prefix>_r2`."""
    metrics = evaluation.regression_metrics(with_prediction(df, model)).first()
    return {f"{prefix}_{name}": metrics[name] for name in evaluation.METRICS}


def build_prediction_rows(
    pitches: DataFrame,
    aliased_model: AliasedModel,
    scored_at: Column,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build prediction rows with pitch identifiers, inputs, predicted and actual values, and scoring metadata.

    All standard inputs in `pitches` are kept, even those this model version does not use, so the table
    schema stays stable when the alias is reassigned. `extra_columns` are passed through as well.
    """
    require_columns(pitches, IDENTITY_COLUMNS, "the predictions table")
    standard_inputs = (name for name in MODEL_INPUTS if name in pitches.columns)
    return with_prediction(pitches, aliased_model.model).select(
        *dict.fromkeys(
            [
                *IDENTITY_COLUMNS,
                *standard_inputs,
                *aliased_model.model.inputs,
                *extra_columns,
            ]
        ),
        PREDICTED,
        ACTUAL,
        lit(aliased_model.name).alias("model_name"),
        lit(str(aliased_model.version)).alias("model_version"),
        lit(aliased_model.alias).alias("model_alias"),
        scored_at.alias("scored_at"),
    )


def filter_unscored(pitches: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the `pitches` whose key has no valid prediction from any model version."""
    scored_keys = (
        predictions.filter(~is_missing(predictions, PREDICTED))
        .select(*PITCH_KEY)
        .distinct()
    )
    return pitches.join(
        broadcast_if_small(scored_keys, "scored-keys"), list(PITCH_KEY), "left_anti"
    )


def score_with_models(pitches: DataFrame, models: Sequence[AliasedModel]) -> DataFrame:
    """Score in a single scan, returning one row per pitch and model with its count of missing inputs."""
    score_structs = [
        struct(
            lit(aliased_model.alias).alias("model_alias"),
            lit(str(aliased_model.version)).alias("model_version"),
            aliased_model.model.prediction(pitches).alias(PREDICTED),
            count_true(
                is_missing(pitches, name) for name in aliased_model.model.inputs
            ).alias("missing_values"),
        )
        for aliased_model in models
    ]
    scores = pitches.select(*PITCH_KEY, array(*score_structs).alias("scores"))
    return scores.select(*PITCH_KEY, inline("scores"))


def compare_models(
    features: DataFrame, models: Sequence[AliasedModel], baseline: str = CHAMPION
) -> DataFrame:
    """Compute each model's metrics on the same rows, overall and by pitch type.

    `mean_abs_gap` is the mean absolute difference from the predictions of the `baseline` alias.
    """
    index_by_alias = {
        aliased_model.alias: index for index, aliased_model in enumerate(models)
    }
    predictions = array(
        *(aliased_model.model.prediction(features) for aliased_model in models)
    )
    abs_diff = F.abs(col(PREDICTED) - col("predictions")[index_by_alias[baseline]])
    moments_by_type = (
        features.select("pitch_type", TARGET, predictions.alias("predictions"))
        .select("*", posexplode("predictions").alias("position", PREDICTED))
        .groupBy("position", col("pitch_type").alias("slice_name"))
        .agg(*evaluation.error_moments(actual=TARGET), F.sum(abs_diff).alias("gap"))
    )
    merged = (
        evaluation.with_overall_slice(moments_by_type)
        .groupBy("position", "slice_name")
        .agg(*evaluation.merged_moments(), F.sum("gap").alias("gap"))
    )
    versions = lit([aliased_model.version for aliased_model in models]).cast(
        "array<bigint>"
    )
    return evaluation.with_metrics(merged).select(
        get(lit(list(index_by_alias)), "position").alias("model_alias"),
        "slice_name",
        get(versions, "position").alias("version_number"),
        "n_rows",
        *evaluation.METRICS,
        (col("gap") / col("n_rows")).alias("mean_abs_gap"),
    )


def compare_paired_errors(
    features: DataFrame, models: Sequence[AliasedModel], baseline: str = CHAMPION
) -> DataFrame:
    """Compute each other model's MSE reduction relative to `baseline` and test its significance.

    The standard error is clustered by game, because pitches in a game share pitchers, park and
    tracking and are not independent. The `verdict` uses a 95% confidence level.
    """
    aliases = [aliased_model.alias for aliased_model in models]
    sq_errors = array(
        *(
            (aliased_model.model.prediction(features) - col(TARGET)) ** 2
            for aliased_model in models
        )
    )
    gains_by_game = (
        features.select("game_pk", sq_errors.alias("errors"))
        .select("*", posexplode("errors").alias("position", "error"))
        .filter(col("position") != aliases.index(baseline))
        .groupBy("position", "game_pk")
        .agg(
            count("*").alias("n"),
            F.sum(get("errors", aliases.index(baseline)) - col("error")).alias("gain"),
        )
    )
    gain = col("gain")
    n_rows = col("n").cast("double")
    n_games = count("*")
    mse_gain = F.sum(gain) / F.sum(n_rows)
    residual_ss = (
        F.sum(gain**2)
        - 2 * mse_gain * F.sum(gain * n_rows)
        + mse_gain**2 * F.sum(n_rows**2)
    )
    standard_error = sqrt(
        try_divide(greatest(residual_ss, lit(0)) * n_games, n_games - 1)
    ) / F.sum(n_rows)
    verdict = when(
        F.abs(mse_gain) > _Z_95 * standard_error,
        when(mse_gain > 0, "better").otherwise("worse"),
    )
    return gains_by_game.groupBy(
        get(lit(aliases), "position").alias("model_alias")
    ).agg(
        n_games.alias("games"),
        F.sum("n").alias("n_rows"),
        mse_gain.alias("mse_gain"),
        standard_error.alias("standard_error"),
        verdict.otherwise("undecided").alias("verdict"),
    )


def compare_with_logged(predictions: DataFrame, champion: Model) -> DataFrame:
    """Rescore labelled rows with `champion` and compare against the logged predictions, per logged version."""
    logged = col(PREDICTED)
    rescored = col("replayed")
    actual = col(ACTUAL)
    labelled = predictions.filter(evaluation.is_labelled())
    return (
        labelled.withColumn("replayed", champion.prediction(labelled))
        .groupBy("model_version")
        .agg(
            count("*").alias("n_labelled"),
            avg(logged).alias("mean_logged"),
            avg(rescored).alias("mean_champion"),
            avg(F.abs(rescored - logged)).alias("mean_abs_shift"),
            F.max(F.abs(rescored - logged)).alias("max_abs_shift"),
            sqrt(avg((actual - logged) ** 2)).alias("rmse_logged"),
            sqrt(avg((actual - rescored) ** 2)).alias("rmse_champion"),
        )
    )


def rmse_by_round(features: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the RMSE on `features` before the first tree (round 0) and after each tree, in a single scan."""
    forest, feature_array = model.deploy(features)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        sse_by_round = np.zeros(len(forest.value.trees) + 1)
        for batch in batches:
            labels, stages = batch[TARGET].to_numpy(), forest.value.stages(
                feature_matrix(batch["features"])
            )
            sse_by_round += [
                np.square(labels - predictions).sum() for predictions in stages
            ]
            n_rows += len(labels)
        yield pa.record_batch({"rows": [n_rows], "squared": [sse_by_round]})

    return (
        features.select(feature_array.alias("features"), TARGET)
        .mapInArrow(sum_squared_errors, "rows bigint, squared array<double>")
        .select("rows", posexplode("squared").alias("round_number", "squared_error"))
        .groupBy("round_number")
        .agg(
            F.sum("rows").alias("n_rows"),
            sqrt(try_divide(F.sum("squared_error"), F.sum("rows"))).alias("rmse"),
        )
    )


def report_signature_coverage(pitches: DataFrame, versions: DataFrame) -> DataFrame:
    """Report, per model version, whether `pitches` has its input columns and how many rows populate them all."""
    reports = []
    for version_number, inputs in versions.select(
        "version_number", "input_names"
    ).collect():
        missing_inputs = sorted(set(inputs).difference(pitches.columns))
        status = (
            "no_signature"
            if not inputs
            else "missing_inputs" if missing_inputs else "ok"
        )
        n_complete = lit(None).cast("bigint")
        if status == "ok":
            n_complete = count_where(all_present(pitches, sorted(set(inputs))))
        reports.append(
            struct(
                lit(version_number).cast("bigint").alias("version_number"),
                lit(status).alias("status"),
                lit(missing_inputs).cast("array<string>").alias("missing_inputs"),
                count("*").alias("rows_to_score"),
                n_complete.alias("rows_with_all_inputs"),
            )
        )
    return pitches.agg(array(*reports).alias("reports")).select(inline("reports"))
