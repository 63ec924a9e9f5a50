"""Tests for batch and streaming model scoring."""

from __future__ import annotations

from dataclasses import replace

import pytest

from moundworks.errors import MissingColumnsError, NoRowsError
from moundworks.models.model import CustomModel
from moundworks.operators.changes import find_stale_predictions
from moundworks.operators.scoring import with_prediction
from moundworks.plans.scoring import score_backlog, score_season
from moundworks.schema import PREDICTED, PREDICTIONS_TABLE
from moundworks.streaming import predictions as streams
from tests.restarts import delete_last_commit, reopen_namespace
from tests.rows import (
    NAN,
    column,
    day,
    make_history_df,
    make_pitch,
    prediction,
    make_predictions_df,
    random_pitches,
    collect_sorted_tuples,
)
from tests.trees import ReferenceTreeModel, as_champion, random_model

CHAMPION = as_champion(random_model())


@pytest.mark.parametrize("depths", [(0, 1, 3, 4, 7, 10), (0,), ()])
def test_predictions_match_reference_tree_traversal(spark, depths):
    edge_cases = [
        make_pitch(),
        make_pitch(release_speed=None, vaa=NAN),
        make_pitch(spin_rate=NAN, p_throws=None),
        make_pitch(stand="R "),
    ]
    pitches = random_pitches(300) + edge_cases
    model = random_model(depths)
    pitches_df = make_history_df(spark, pitches)
    scored_df = with_prediction(pitches_df.select(*reversed(pitches_df.columns)), model)
    assert column(scored_df, PREDICTED) == pytest.approx(
        list(map(ReferenceTreeModel(model).predict, pitches)), abs=1e-15
    )


def test_custom_model_receives_inputs_in_declared_order(spark):
    model = CustomModel(
        ("vaa", "release_speed"),
        lambda inputs: inputs.iloc[:, 0] - 10 * inputs["release_speed"],
    )
    assert column(
        with_prediction(
            make_history_df(spark, [make_pitch(release_speed=1.0, vaa=2.0)]), model
        ),
        PREDICTED,
    ) == [-8.0]


def test_scoring_overwrites_predictions_unless_validation_fails(spark, namespace):
    excluded_pitches = [make_pitch(season=2024), make_pitch(pitch_type="CU")]
    pitches_df = make_history_df(
        spark,
        [make_pitch()] * 250
        + [make_pitch(pitcher_id=None, vaa=None, pitch_rv=None)]
        + excluded_pitches,
    )
    score_season(namespace, pitches_df, CHAMPION, 2024)
    report = score_season(namespace, pitches_df, CHAMPION)
    assert (
        report.version,
        report.rows_scored,
        [row.pitcher_id for row in report.top_pitchers],
    ) == (3, 251, [7])

    with pytest.raises(NoRowsError):
        score_season(namespace, pitches_df, CHAMPION, 1900)
    with pytest.raises(MissingColumnsError, match="extension, vaa"):
        score_season(namespace, pitches_df.drop("vaa", "extension"), CHAMPION)
    with pytest.raises(ValueError, match="names no inputs"):
        score_season(
            namespace, pitches_df, as_champion(replace(CHAMPION.model, inputs=()))
        )
    assert column(
        namespace.read(PREDICTIONS_TABLE).groupBy("scored_at").count(), "count"
    ) == [251]


def test_backfill_scores_each_unscored_row_once(spark, namespace):
    logged_rows = [
        prediction(value, pitch_number=key)
        for key, value in [(1, 0.1), (1, None), (2, NAN)]
    ]
    namespace.write(make_predictions_df(spark, logged_rows), PREDICTIONS_TABLE)
    pitches_df = make_history_df(
        spark, [make_pitch(pitch_number=key) for key in (1, 2, 3, 3)]
    )
    assert collect_sorted_tuples(
        score_backlog(namespace, pitches_df, CHAMPION), "pitch_number"
    ) == [(2,), (3,), (3,)]
    assert score_backlog(namespace, pitches_df, CHAMPION).isEmpty()
    assert namespace.count(PREDICTIONS_TABLE) == 6


def test_prediction_is_stale_when_pitch_is_corrected_or_withdrawn(spark):
    first_load = [make_pitch(pitch_number=key, vaa=NAN) for key in (1, 2, 3, 4)]
    latest_vaa = {1: NAN, 2: None, 4: -5.0, 5: -5.0}
    second_load = [
        make_pitch(pitch_number=key, vaa=vaa, file_batch_time=day(1))
        for key, vaa in latest_vaa.items()
    ]
    logged_rows = [
        *(prediction(**row) for row in first_load),
        prediction(pitch_number=4, vaa=-5.0),
    ]
    stale_df = find_stale_predictions(
        make_history_df(spark, first_load + second_load),
        make_predictions_df(spark, logged_rows),
    )
    assert collect_sorted_tuples(stale_df, "pitch_number", "reason") == [
        (2, "corrected"),
        (3, "withdrawn"),
    ]


def test_stream_scores_new_pitches_exactly_once_with_current_model_version(
    spark, namespace
):
    def run_stream(version):
        scored_df = streams.score_new_pitches(
            namespace, namespace.stream("pitches"), replace(CHAMPION, version=version)
        )
        return collect_sorted_tuples(scored_df, "pitch_number", "model_version")

    namespace.append(
        make_history_df(spark, [make_pitch(), make_pitch(), make_pitch(season=2024)]),
        "pitches",
    )
    assert run_stream(1) == run_stream(2) == [(1, "1"), (1, "1")]
    delete_last_commit(namespace, streams.STREAMED_PREDICTIONS_TABLE)
    namespace.append(make_history_df(spark, [make_pitch(pitch_number=2)]), "pitches")
    assert run_stream(3) == [(1, "1"), (1, "1"), (2, "3")]


def test_upsert_keeps_latest_prediction_regardless_of_arrival_order(spark, namespace):
    def append_and_upsert(target, *records):
        rows = [
            prediction(value, game_pk=key, scored_at=day(offset), model_version=version)
            for key, offset, version, value in records
        ]
        target.append(make_predictions_df(spark, rows), "log")
        return collect_sorted_tuples(
            streams.upsert_latest_predictions(target, target.stream("log")),
            "game_pk",
            "model_version",
            PREDICTED,
        )

    append_and_upsert(
        namespace,
        (1, 1, "9", 0.5),
        (2, 1, "9", NAN),
        (2, 1, "9", -0.5),
        (2**40, 1, "9", 0.5),
        (3, 1, "9", 0.5),
    )
    delete_last_commit(namespace, streams.LATEST_PREDICTIONS_TABLE)
    assert append_and_upsert(
        reopen_namespace(namespace),
        (1, 1, "10", 0.1),
        (2, 0, "10", 0.9),
        (3, 2, "8", None),
    ) == [
        (1, "10", 0.1),
        (2, "9", -0.5),
        (3, "8", None),
        (2**40, "9", 0.5),
    ]


def test_standings_do_not_double_count_replayed_rows(spark, namespace):
    def append_and_update(*records):
        namespace.append(
            make_predictions_df(
                spark,
                [
                    prediction(value, pitcher_id=pitcher_id)
                    for pitcher_id, value in records
                ],
            ),
            "log",
        )
        standings_df = streams.update_standings(
            namespace, namespace.stream("log"), min_fastballs=3
        )
        return collect_sorted_tuples(
            standings_df, "pitcher_id", "fastballs", "mean_predicted", "qualified"
        )

    assert append_and_update((1, 1.0), (1, NAN), (None, None)) == [
        (None, 1, None, False),
        (1, 2, 1.0, False),
    ]
    delete_last_commit(namespace, streams.STANDINGS_TABLE)
    assert append_and_update((1, 3.0)) == [(None, 1, None, False), (1, 3, 2.0, True)]
