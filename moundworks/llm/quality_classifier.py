"""A quality classifier trained on trusted documents and the unlabelled corpus, with no negative labels.

Texts are read once into a narrow feature table. An initial model, fitted on a bounded sample, scores the
remaining documents, and the ranks of the trusted ones are used to estimate the class prior. The `pu_risk`
objective is then minimised over all rows in a few passes, warm-started from the sample's weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zip_with,
)

from moundworks.batches import settle_worker
from moundworks.cluster import materialize, short_lived_scratch
from moundworks.llm.pu_risk import estimate_prior, compute_loss_sums, minimise_risk
from moundworks.llm.quality_features import FEATURE_COUNT, text_features

THRESHOLD = 0.3

_NEUTRAL_PRIOR = 0.5
_SCORE_BINS = 1000
_MAX_SAMPLE_PASSES = 100

# Divided by the number of positives and added to the L2 penalty to avoid overfitting when positives are scarce.
_SCARCITY_PENALTY = 0.02


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the estimated fraction of high-quality documents in the corpus."""

    weights: tuple[float, ...] = (0.0,) * FEATURE_COUNT
    prior: float = _NEUTRAL_PRIOR

    def score(self, features: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda feature, weight: feature * weight
        )
        margin = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return features[0] / (1 + exp(-margin))


def build_feature_table(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `features` for each row, computed from its full text."""
    return docs.select("doc_id", text_features(docs).alias("features"))


def fit_quality_model(
    features: DataFrame,
    trusted: DataFrame,
    penalty: float = 1e-4,
    sample_rows: int = 20_000,
    max_passes: int = 20,
) -> QualityModel:
    """Fit a model on `build_feature_table` output. All rows are unlabelled data; `trusted` ids are also positives.

    Trusted documents should be a representative sample of the high-quality ones. `sample_rows` caps the expected
    number of positives, and of other rows, collected to the driver for the initial model. Texts without words
    are excluded, null ids are never trusted, and duplicate rows count each time. Without any trusted text the
    model is neutral: it scores every text that has words 0.5.
    """
    labels = trusted.select("doc_id").distinct().withColumn("positive", lit(True))
    labelled = features.join(labels, "doc_id", "left").fillna({"positive": False})
    with short_lived_scratch():
        examples = materialize(labelled, "quality-examples").filter(
            col("features")[0] > 0
        )
        n_rows, n_positives = examples.agg(count("*"), count_if("positive")).first()
        if not n_positives:
            return QualityModel()
        penalty += _SCARCITY_PENALTY / n_positives

        fraction = least(
            lit(0.5), sample_rows / when(col("positive"), n_positives).otherwise(n_rows)
        )
        is_sampled = pmod(xxhash64("doc_id", "features"), lit(2**53)) < fraction * 2**53
        sample = examples.filter(is_sampled).distinct().toArrow()
        n_sampled_positives = sample["positive"].to_numpy().sum()

        weights, prior = np.zeros(FEATURE_COUNT), _NEUTRAL_PRIOR
        if 0 < n_sampled_positives < n_positives:
            sample_loss_fn = partial(_local_loss_sums, sample)
            weights = minimise_risk(
                sample_loss_fn, prior, penalty, weights, _MAX_SAMPLE_PASSES
            )
            prior = _estimate_class_prior(
                examples.filter(~is_sampled), QualityModel(tuple(weights.tolist()))
            )
            weights = minimise_risk(
                sample_loss_fn, prior, penalty, weights, _MAX_SAMPLE_PASSES
            )
        weights = minimise_risk(
            partial(_distributed_loss_sums, examples),
            prior,
            penalty,
            weights,
            max_passes,
        )
    # Round away floating-point differences caused by the summation order across tasks.
    return QualityModel(tuple(weights.round(6).tolist()), prior)


def _local_loss_sums(examples: pa.Table, weights: np.ndarray) -> np.ndarray:
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    return np.stack(
        [
            compute_loss_sums(features[examples["positive"].to_numpy()], weights),
            compute_loss_sums(features, weights),
        ]
    )


def _distributed_loss_sums(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute `_local_loss_sums` over all rows. Each total has its own shuffle key to avoid a single-task reduce."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        totals = np.ravel(
            sum(_local_loss_sums(pa.table(batch), weights) for batch in batches)
        ).astype(np.float64)
        yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

    partial_sums = examples.select("features", "positive").mapInArrow(
        sum_partition, "place long, total double"
    )
    totals = (
        partial_sums.groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    return totals["total"].to_numpy().reshape(2, -1)


def _estimate_class_prior(held_out: DataFrame, model: QualityModel) -> float:
    binned = held_out.groupBy(floor(model.score(col("features")) * _SCORE_BINS))
    histograms = np.zeros((2, _SCORE_BINS + 1))
    for score_bin, *counts in binned.agg(count_if("positive"), count("*")).collect():
        histograms[:, score_bin] = counts
    return estimate_prior(*histograms)


def score_quality(
    features: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score `build_feature_table` output, returning `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`).

    Null text or text without words scores 0. Rows are scored independently on their full text, so null ids
    and duplicate rows are preserved and empty input yields empty output.
    """
    scored = features.select("doc_id", model.score(col("features")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, keeping all columns. No text is shuffled."""
    return docs.filter(model.score(text_features(docs)) >= threshold)
