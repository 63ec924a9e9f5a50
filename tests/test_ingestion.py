"""Tests for streaming ingestion into bronze and silver, upserts and the change feed."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col

from moundworks.errors import MissingTableError, TableExistsError
from moundworks.operators.changes import detect_pitch_changes
from moundworks.plans.ingestion import ingest_feeds
from moundworks.schema import BRONZE_TABLE, SILVER_TABLE
from moundworks.sources import raw_files
from moundworks.sources.namespace import Namespace
from moundworks.sources.raw_files import land_files
from moundworks.streaming import upsert
from moundworks.streaming.change_feed import fetch_changes, publish_changes
from moundworks.streaming.ingest import (
    SILVER_DESCRIPTION,
    append_silver,
    to_bronze,
    upsert_games,
)
from tests.restarts import delete_last_commit, write_orphan_files, reopen_namespace
from tests.rows import (
    NAN,
    NOON,
    column,
    day,
    event,
    make_feed_files_df,
    make_game_json,
    make_history_df,
    make_pitch,
    make_play,
    collect_sorted_tuples,
)


def test_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    namespace = Namespace(spark, "ball_park", str(tmp_path / "ball park's"))
    raw_folder = namespace.raw_folder
    old_timestamp = day(-400) + timedelta(microseconds=1)
    assert ingest_feeds(namespace, raw_folder).silver_rows == 0

    # The truncated document is synthetic test data.
    initial_files = {
        "a": make_game_json(make_play(event(), event())),
        "b": make_game_json(make_play(event()), season=None),
        "cut": '{"é',
        "blank": " \n",
    }
    assert land_files(make_feed_files_df(spark, initial_files), raw_folder) == 4
    report = ingest_feeds(namespace, raw_folder, files_per_batch=2)
    assert (report.files, report.silver_rows) == (3, 3)
    assert len(set(column(namespace.read(BRONZE_TABLE), "file_batch_time"))) == 1

    for table in (BRONZE_TABLE, SILVER_TABLE):
        delete_last_commit(namespace, table)
        write_orphan_files(namespace, table)
    namespace = reopen_namespace(namespace)
    assert land_files(make_feed_files_df(spark, initial_files), raw_folder) == 0
    land_files(
        make_feed_files_df(
            spark,
            {"late": make_game_json(make_play(event(umpire="Rex")), season=2024)},
            old_timestamp,
        ),
        raw_folder,
    )
    ingest_feeds(namespace, raw_folder)

    bronze_df = namespace.read(BRONZE_TABLE)
    assert collect_sorted_tuples(
        bronze_df, "file_name", "is_valid", "file_modification_time"
    ) == [
        ("a.json", True, NOON),
        ("b.json", True, NOON),
        ("cut.json", False, NOON),
        ("late.json", True, old_timestamp),
    ]
    assert column(bronze_df.filter("NOT is_valid"), "file_size") == [4]
    assert bronze_df.filter("to_json(document) LIKE '%Rex%'").count() == 1
    assert collect_sorted_tuples(namespace.read(SILVER_TABLE), "season") == [
        (None,),
        (2024,),
        (2025,),
        (2025,),
    ]
    assert (
        spark.catalog.getTable(namespace.qualified(SILVER_TABLE)).description
        == SILVER_DESCRIPTION
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["ball park's"]


@pytest.fixture
def small_workers(monkeypatch):
    """Make file landing fail if a worker receives a batch larger than 2 MiB."""
    original_land_batches = raw_files._land_batches

    def land_batches_with_size_limit(folder, batches):
        for batch in batches:
            if batch.nbytes > 2**21:
                raise RuntimeError(f"A worker holds {batch.nbytes} bytes of documents.")
            yield from original_land_batches(folder, [batch])

    monkeypatch.setattr(raw_files, "_land_batches", land_batches_with_size_limit)


@pytest.mark.usefixtures("small_workers")
def test_land_files_limits_worker_batch_size(spark, tmp_path):
    # The file bodies are synthetic padding.
    files_df = spark.range(0, 60, 1, 1).selectExpr(
        "id || '.json' AS file_path", "rpad(id, 200000, 'x') AS body"
    )
    assert land_files(files_df, str(tmp_path)) == 60
    assert all(
        (tmp_path / f"{i}.json").read_text() == str(i).ljust(200_000, "x")
        for i in range(60)
    )


def test_stream_rejects_target_table_with_imported_rows(spark, namespace):
    namespace.write(make_history_df(spark, [make_pitch()]), SILVER_TABLE)
    namespace.append(
        to_bronze(make_feed_files_df(spark, {"a": make_game_json()})), BRONZE_TABLE
    )
    with pytest.raises(TableExistsError):
        append_silver(namespace)


def test_stream_does_not_resume_into_overwritten_table(spark, namespace):
    namespace.append(
        to_bronze(make_feed_files_df(spark, {"a": make_game_json(make_play(event()))})),
        BRONZE_TABLE,
    )
    append_silver(namespace)
    namespace.write(
        make_history_df(spark, [make_pitch(), make_pitch()]),
        SILVER_TABLE,
        overwrite=True,
    )
    with pytest.raises(TableExistsError):
        append_silver(namespace)
    assert namespace.count(SILVER_TABLE) == 2


def test_rejects_blank_namespace_missing_table_and_path_traversal(spark, namespace):
    with pytest.raises(ValueError):
        Namespace(spark, "  ")
    with pytest.raises(MissingTableError):
        namespace.read(SILVER_TABLE)
    with pytest.raises(Exception, match="leads out of the target folder"):
        land_files(
            make_feed_files_df(spark, {"../../elsewhere": "{}"}), namespace.raw_folder
        )


def test_upsert_keeps_pitches_from_latest_valid_file_per_game(
    spark, namespace, monkeypatch
):
    def ingest_and_upsert(day_offset, **bodies):
        namespace.append(
            to_bronze(make_feed_files_df(spark, bodies, day(day_offset))), BRONZE_TABLE
        )
        return collect_sorted_tuples(
            upsert_games(namespace, namespace.stream(BRONZE_TABLE)),
            "game_pk",
            "release_speed",
        )

    def make_feed(game_pk, *speeds):
        return make_game_json(make_play(*map(event, speeds)), game_pk=game_pk)

    large_pk = 2**40
    assert ingest_and_upsert(
        0,
        a=make_feed(1, 90, 91),
        b=make_feed(2, 80),
        b_r2=make_feed(2, 92, 92),
        c=make_feed(large_pk, 93),
    ) == [
        (1, 90),
        (1, 91),
        (2, 92),
        (2, 92),
        (large_pk, 93),
    ]

    def fail_before_logging_files(table, rows, batch_id):
        if "pitch_rv" not in rows.columns:
            raise RuntimeError("stopped in the middle of a batch")
        original_add(table, rows, batch_id)

    log_table = "silver_current_pitches_log"
    original_add = upsert.MergeOnReadTable.add
    files_before = set(namespace.read(log_table).inputFiles())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(upsert.MergeOnReadTable, "add", fail_before_logging_files)
        ingest_and_upsert(2, a_r2=make_feed(1, 95), b_r3="{", c_r2=make_feed(large_pk))
    assert namespace.count("silver_current_pitches") == 5
    assert (
        files_before < set(namespace.read(log_table).inputFiles())
        and namespace.count(log_table) == 5 + 1
    )

    monkeypatch.setattr(upsert, "APPENDS_PER_COMPACTION", 2)
    assert ingest_and_upsert(
        1, a_r3=make_feed(1, 70), c_r3=make_feed(large_pk, 70)
    ) == [(1, 95), (2, 92), (2, 92)]
    assert len(namespace.published(log_table).current_writes()) == 1


def test_failed_write_leaves_table_and_change_feed_unchanged(spark, namespace):
    def collect_changes(consumer):
        changes = []
        namespace.published("numbers").fetch_changes(
            consumer, lambda df: changes.extend(collect_sorted_tuples(df))
        )
        return changes

    namespace.write(spark.range(2), "numbers", description="It's a test.")
    assert collect_changes("early") == [
        (1, "overwrite", 0, "insert"),
        (1, "overwrite", 1, "insert"),
    ]
    snapshot_df = namespace.read("numbers")
    failing_df = spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    for write in (partial(namespace.write, overwrite=True), namespace.append):
        with pytest.raises(Exception, match="is not true"):
            write(failing_df, "numbers")
    assert (
        collect_sorted_tuples(reopen_namespace(namespace).read("numbers"))
        == [(0,), (1,)]
        and collect_changes("early") == []
    )
    assert (
        spark.catalog.getTable(namespace.qualified("numbers")).description
        == "It's a test."
    )

    # Simulate a writer that crashed after writing its data files but before committing them to the log.
    spark.range(90, 91).write.mode("append").parquet(
        namespace.path("published/numbers/generation=1/write_number=2")
    )
    namespace.append(spark.range(1, 2), "numbers")
    assert collect_sorted_tuples(spark.table(namespace.qualified("numbers"))) == [
        (0,),
        (1,),
        (1,),
    ]
    for start in (5, 6):
        namespace.write(spark.range(start, start + 1), "numbers", overwrite=True)
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)] and collect_sorted_tuples(
        namespace.read("numbers")
    ) == [(6,)]
    assert collect_changes("early") == [
        (3, "append", 1, "insert"),
        *((4, "overwrite", row_id, "delete") for row_id in (0, 1, 1)),
        (4, "overwrite", 5, "insert"),
        (5, "overwrite", 5, "delete"),
        (5, "overwrite", 6, "insert"),
    ]


@pytest.mark.parametrize("order", [(0, 2, 1), (2, 1, 0)])
def test_change_feed_from_out_of_order_loads_matches_full_recompute(
    spark, namespace, order
):
    speeds_by_load = [
        {1: 90.0, 2: 90.0},
        {1: 91.0, 2: 90.0, 3: 90.0},
        {1: 91.0, 4: 90.0},
    ]
    history = []
    for load_index in order:
        for key, speed in speeds_by_load[load_index].items():
            history.append(
                make_pitch(
                    pitch_number=key,
                    release_speed=speed,
                    file_batch_time=day(load_index),
                )
            )
        changes_df = publish_changes(namespace, make_history_df(spark, history))
    assert collect_sorted_tuples(changes_df) == collect_sorted_tuples(
        detect_pitch_changes(make_history_df(spark, history))
    )
    assert (3, day(2), "delete") in collect_sorted_tuples(
        changes_df, "pitch_number", "file_batch_time", "change_type"
    )


def test_change_feed_consumers_receive_each_change_once(spark, namespace):
    def make_load(day_offset, speeds):
        return [
            make_pitch(
                pitch_number=key, release_speed=speed, file_batch_time=day(day_offset)
            )
            for key, speed in speeds
        ]

    def collect_changes(consumer):
        changes = []
        fetch_changes(
            namespace,
            consumer,
            lambda df, _: changes.extend(
                collect_sorted_tuples(df, "pitch_number", "change_type")
            ),
        )
        return changes

    first_load = make_load(0, [(1, NAN), (2, None), (3, 90.0), (4, 90.0), (5, 90.0)])
    second_load = make_load(
        1, [(1, NAN), (1, NAN), (2, None), (3, 90.0), (3, 91.0), (4, None), (6, 90.0)]
    )
    publish_changes(namespace, make_history_df(spark, first_load))
    assert collect_changes("early") == [(key, "insert") for key in range(1, 6)]
    for _ in range(2):
        publish_changes(namespace, make_history_df(spark, first_load + second_load))
    assert collect_changes("early") == [
        (3, "update"),
        (4, "update"),
        (5, "delete"),
        (6, "insert"),
    ]
    assert collect_changes("early") == []
    assert len(collect_changes("late")) == 9
