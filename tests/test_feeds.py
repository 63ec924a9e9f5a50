"""Tests for schedule and game feed parsing. The malformed and edge-case documents are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from moundworks.cluster import create_small_df
from moundworks.operators.feeds import (
    explode_plays,
    flatten_pitches,
    parse_feeds,
    build_silver_pitches,
    find_value_errors,
    audit_record_counts,
)
from moundworks.operators.schedule import find_pending_games, extract_scheduled_games
from moundworks.streaming.ingest import to_bronze
from tests.rows import (
    column,
    event,
    make_feed_files_df,
    make_game_json,
    make_play,
    collect_sorted_tuples,
)


def make_parsed_feeds_df(spark, **bodies):
    return parse_feeds(make_feed_files_df(spark, bodies))


def make_responses_df(spark, *bodies):
    rows = [
        {"request_id": i, "season": 2024 + i % 2, "team_id": i, "body": body}
        for i, body in enumerate(bodies)
    ]
    return create_small_df(
        spark, rows, "request_id bigint, season int, team_id bigint, body string"
    )


def make_schedule_json(*game_pks_by_date):
    return json.dumps(
        {
            "dates": [
                {"games": [{"gamePk": pk} for pk in game_pks]}
                for game_pks in game_pks_by_date
            ]
        }
    )


def test_only_a_single_complete_json_object_is_valid(spark):
    valid_bodies = ["{}", ' {"a": [1]}\n']
    invalid_bodies = [
        "",
        " ",
        '{"a": [1',
        "[{}]",
        "3",
        "null",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    parsed_df = make_parsed_feeds_df(
        spark,
        **{f"{i:02}": body for i, body in enumerate(valid_bodies + invalid_bodies)},
    )
    assert column(audit_record_counts(parsed_df).orderBy("file_path"), "is_valid") == [
        True
    ] * len(valid_bodies) + [False] * len(invalid_bodies)


def test_duplicate_json_keys_resolve_to_last_value(spark):
    body = (
        '{"gamePk": 5, "x": 1, "x": 2, '
        + make_game_json(make_play(event(), event()), game_pk=6)[1:]
    )
    assert column(
        build_silver_pitches(to_bronze(make_feed_files_df(spark, {"a": body}))),
        "game_pk",
    ) == [6, 6]


def test_parses_only_correctly_typed_values_and_castable_strings(spark):
    speeds = [
        94,
        94.3,
        "94.3",
        1e21,
        "n/a",
        "",
        "NaN",
        "1d",
        True,
        {"mph": 94},
        [94],
        None,
    ]
    pitch_numbers = [2, "2", 2.5, 2**40, True]
    body = make_game_json(
        make_play(*(event(speed) for speed in speeds)),
        make_play(
            *(
                event(pitchNumber=value, details={"code": value, "isBall": value})
                for value in pitch_numbers
            )
        ),
        game_pk=2**40,
    )
    pitches = flatten_pitches(make_parsed_feeds_df(spark, one=body)).collect()
    assert [row.release_speed for row in pitches[: len(speeds)]] == [
        94.0,
        94.3,
        94.3,
        1e21,
    ] + [None] * 8
    assert [
        (row.pitch_number, row.pitch_code, row.is_ball)
        for row in pitches[len(speeds) :]
    ] == [
        (2, None, None),
        (2, "2", None),
        (None, None, None),
        (None, None, None),
        (None, None, True),
    ]
    assert {
        (row.game_pk, row.season, row.game_date, row.spin_rate) for row in pitches
    } == {(2**40, 2025, date(2025, 6, 1), 2300.0)}


def test_audit_counts_every_file_play_and_event(spark):
    events = [
        event(),
        event(),
        event(None),
        event(isPitch=False),
        event(isPitch=None),
        {},
        None,
        7,
    ]
    parsed_df = make_parsed_feeds_df(
        spark,
        a=make_game_json(
            make_play(*events),
            make_play(),
            make_play(playEvents={"not": "a list"}),
            None,
        ),
        b=make_game_json(),
        c='{"message": "no such game"}',
        d=make_game_json(make_play(event()))[:-9],
    )
    assert [
        row[1:] for row in collect_sorted_tuples(audit_record_counts(parsed_df))
    ] == [
        (True, 4, 8, 3, 2),
        (True, 0, 0, 0, 0),
        (True, 0, 0, 0, 0),
        (False, 0, 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        explode_plays(parsed_df), "play_position", "pitcher_id", "n_events"
    ) == [
        (0, 7, 8),
        (1, 7, 0),
        (2, 7, 0),
        (3, None, 0),
    ]


def test_value_errors_are_counted_once_per_affected_pitch(spark):
    plays = [
        make_play(event("n/a"), event(None), about={"inning": "top"}),
        make_play(event(), event("n/a", isPitch=False)),
        {},
    ]
    parsed_df = make_parsed_feeds_df(
        spark,
        a=make_game_json(*plays, played="TBD"),
        b="",
        c=make_game_json(played="TBD"),
        d=make_game_json(make_play(event())),
    )
    assert collect_sorted_tuples(find_value_errors(parsed_df)) == [
        ("season=2025/a.json", "game_date", 3),
        ("season=2025/a.json", "inning", 2),
        ("season=2025/a.json", "release_speed", 1),
        ("season=2025/b.json", ":document", 1),
    ]
    with pytest.raises(ValueError, match="game_date in season=2025/a.json"):
        find_value_errors(parsed_df, strict=True)


@pytest.mark.parametrize(
    "body, fault",
    [(make_game_json(make_play(event("n/a"))), "release_speed"), ("{", ":document")],
)
def test_strict_flattening_reports_file_and_invalid_field(spark, body, fault):
    with pytest.raises(SparkRuntimeException, match=f"{fault} in season=2025/bad.json"):
        flatten_pitches(make_parsed_feeds_df(spark, bad=body), strict=True).count()


@pytest.mark.parametrize(
    "body", ["{", make_game_json(make_play(event("n/a"), matchup={}))]
)
def test_quality_filter_does_not_mask_errors_in_strict_mode(spark, body):
    with pytest.raises(SparkRuntimeException, match="season=2025/bad.json"):
        build_silver_pitches(
            to_bronze(make_feed_files_df(spark, {"bad": body})), strict=True
        ).count()


def test_strict_flattening_accepts_missing_values(spark):
    assert (
        flatten_pitches(
            make_parsed_feeds_df(
                spark, a=make_game_json(make_play(event(None), event("95"))), b="{}"
            ),
            strict=True,
        ).count()
        == 2
    )


def test_scheduled_games_preserve_order_and_skip_invalid_ids(spark):
    schedule_json = make_schedule_json(
        [5, None, 0, "7"], [], ["0", "x", 1.5, True, 5, 2**40]
    )
    edge_cases = [
        None,
        schedule_json[:-3],
        "{}",
        '{"dates": [{}, null, {"games": [{}, null, {"gamePk": 9}]}]}',
    ]
    assert collect_sorted_tuples(
        extract_scheduled_games(make_responses_df(spark, schedule_json, *edge_cases)),
        "request_id",
        "list_position",
        "game_pk",
    ) == [
        (0, 1, 5),
        (0, 2, 7),
        (0, 3, 5),
        (0, 4, 2**40),
        (4, 1, 9),
    ]


@pytest.mark.parametrize(
    "choice, games",
    [
        ({"seasons": [2025]}, [3, 4]),
        ({"team_id": 0}, [1, 2]),
        ({"max_games": 1}, [1, 3]),
        ({"max_games": -1}, [1, 2, 3, 4]),
    ],
)
def test_filters_scheduled_games(spark, choice, games):
    filtered_df = extract_scheduled_games(
        make_responses_df(
            spark, make_schedule_json([0, 1, 2]), make_schedule_json([3], [4])
        ),
        **choice,
    )
    assert column(filtered_df, "game_pk") == games


def test_game_is_pending_until_its_exact_file_path_exists(spark):
    games_df = extract_scheduled_games(
        make_responses_df(
            spark, make_schedule_json([1]), make_schedule_json([1, 2], [2])
        )
    )
    landed_df = make_feed_files_df(
        spark, {"game_data_1": "", "game_data_2_r2": make_game_json()}
    )
    assert collect_sorted_tuples(
        find_pending_games(games_df, landed_df), "season", "game_pk", "listings"
    ) == [(2024, 1, 1), (2025, 2, 2)]
    assert find_pending_games(games_df, landed_df, refresh=True).count() == 3
