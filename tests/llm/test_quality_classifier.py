from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from moundworks.llm import queries
from moundworks.llm.pu_risk import estimate_prior, compute_loss_sums, minimise_risk
from moundworks.llm.quality_classifier import (
    build_feature_table,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from moundworks.llm.quality_features import FEATURE_COUNT, feature_matrix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    rows,
    with_conflicting_columns,
)


def generate_web_text(doc_id: int) -> str:
    """Generate clean prose for 70% of IDs and one of three kinds of corrupted text for the rest."""
    words = generate_prose(doc_id, 20 + doc_id % 97).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:9] for _ in range(9)),
    ]
    return corrupted_texts[doc_id % 10] if doc_id % 10 < 3 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            *((doc_id, generate_web_text(doc_id)) for doc_id in range(1500)),
        ],
    )
    positives_df = make_documents_df(
        spark,
        [
            (None, ""),
            *((doc_id, "") for doc_id in range(0, 1500, 3) if doc_id % 10 >= 3),
        ]
        * 2,
    )
    return fit_quality_model(
        build_feature_table(with_conflicting_columns(docs_df, "features positive")),
        positives_df,
        sample_rows=300,
    )


def test_estimates_prior_and_filters_unseen_junk_without_negative_labels(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.06)
    unseen_df = with_conflicting_columns(
        make_documents_df(
            spark, ((doc_id, generate_web_text(doc_id)) for doc_id in range(2000, 2200))
        ),
        "score features",
    )
    filtered_df = filter_by_quality(unseen_df, model)
    assert (
        filtered_df.columns == unseen_df.columns
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(2000, 2200) if doc_id % 10 >= 3
    ]


@pytest.mark.parametrize("prior", [0.3, 0.9])
def test_fitted_weights_are_local_minimum_of_non_negative_risk(prior):
    rng = np.random.default_rng(3)
    positives, negatives = (
        np.column_stack([np.ones(300), rng.normal(mean, 1, (300, 2))])
        for mean in (1.5, -1.5)
    )
    unlabelled = np.vstack([positives, negatives])

    def compute_risk(weights: np.ndarray) -> float:
        negative_risk = (
            np.logaddexp(0, unlabelled @ weights).mean()
            - prior * np.logaddexp(0, positives @ weights).mean()
        )
        return (
            prior * np.logaddexp(0, -positives @ weights).mean()
            + max(0, negative_risk)
            + 0.005 * weights @ weights
        )

    def compute_losses(weights: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                compute_loss_sums(positives, weights),
                compute_loss_sums(unlabelled, weights),
            ]
        )

    best_weights = minimise_risk(compute_losses, prior, 0.01, np.zeros(3), 100)
    assert (
        compute_risk(best_weights)
        <= min(
            compute_risk(best_weights + delta)
            for delta in rng.normal(0, 0.03, (2000, 3))
        )
        + 1e-5
    )


def test_estimates_prior_from_top_scores_when_classes_overlap():
    rng = np.random.default_rng(5)
    positive_scores = rng.normal(2, 1, 50_000)
    unlabelled_scores = np.concatenate(
        [rng.normal(2, 1, 40_000), rng.normal(-1, 1, 60_000)]
    )
    histograms = (
        np.histogram(scores, np.linspace(-6, 7, 500))[0]
        for scores in (positive_scores, unlabelled_scores)
    )
    assert estimate_prior(*histograms) == pytest.approx(0.4, abs=0.01)


def test_features_are_in_unit_interval_and_independent_of_batching():
    texts = pa.array(
        [text for _, text in EDGE_CASE_DOCUMENTS] + ["a a", "a a a b", "b"]
    )
    batch_features = feature_matrix(texts)
    assert (
        batch_features.shape == (len(texts), FEATURE_COUNT)
        and 0 <= batch_features.min()
        and batch_features.max() <= 1
    )
    assert np.array_equal(
        batch_features,
        np.vstack([feature_matrix(texts[i : i + 1]) for i in range(len(texts))]),
    )


def test_edge_cases_are_scored_and_blank_documents_score_zero(spark, model):
    scored_rows = score_quality(
        build_feature_table(make_documents_df(spark, EDGE_CASE_DOCUMENTS)), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score == 0} == {
        9001,
        9002,
        9003,
        None,
    }
    assert all(row.predicted for row in scored_rows if row.doc_id in (9006, 2**62))


def test_keeps_prose_with_zero_or_one_positive_and_handles_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(1, generate_prose(1)), (2, generate_prose(2)), (3, None)]
    )
    neutral_model = fit_quality_model(
        build_feature_table(docs_df), docs_df.filter("doc_id = 3")
    )
    assert rows(score_quality(build_feature_table(docs_df), neutral_model)) == Counter(
        [(1, 0.5, 1), (2, 0.5, 1), (3, 0, 0)]
    )
    assert (
        filter_by_quality(
            docs_df,
            fit_quality_model(
                build_feature_table(docs_df), docs_df.filter("doc_id = 1")
            ),
        ).count()
        == 2
    )
    empty_df = build_feature_table(docs_df.limit(0))
    assert score_quality(empty_df, fit_quality_model(empty_df, docs_df)).isEmpty()


def test_quality_scores_query_is_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    for quality in (0, 1):
        class_rows = [
            scores[row.doc_id]
            for row in labels_df.filter(col("quality") == quality).collect()
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.9
        )

    is_held_out = col("doc_id").isin(
        [doc_id for doc_id, row in scores.items() if row.held_out]
    )
    flipped_df = labels_df.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == scores
