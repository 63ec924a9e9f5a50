"""Tests for importing the CSV export. The malformed records are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest

from moundworks.cluster import create_small_df
from moundworks.errors import NoRowsError, TableExistsError
from moundworks.plans.ingestion import import_release, compute_silver_coverage
from moundworks.sources import release_csv
from moundworks.sources.release_csv import (
    cast_to_types,
    read_csv_text,
    read_release,
    reconcile_schema,
)
from tests.rows import collect_sorted_tuples

TYPES = {
    "season": "int",
    "pitcher_id": "bigint",
    "name": "string",
    "vaa": "double",
    "day": "date",
    "at": "timestamp",
}
HEADER = ",".join(TYPES)
MEMBERS = {
    "a.csv": f'{HEADER}\r\n2024,1,"Vex, ""Ace"" ",NaN,2024-07-06,2024-07-07T09:08:27.000Z\r\n\r\n2024,2\r\n',
    "deep/_b.CSV": f"{HEADER}\nNA,3,Zoë,-5,2024,\n",
    "swapped.csv": "pitcher_id,season,name,vaa,day,at\n4,2025,,1.5e1,,\n",
    "header.csv": HEADER,
    "empty.csv": "",
    "__MACOSX/a.csv": "resource fork",
    "notes.txt": "not data",
}


def make_release_df(spark, members):
    rows = [
        {"file_name": name, "content": content} for name, content in members.items()
    ]
    return read_release(
        create_small_df(spark, rows, "file_name string, content string")
    )


@pytest.fixture(scope="module")
def text(spark):
    return make_release_df(spark, MEMBERS)


def test_unparseable_fields_are_cast_to_null(text):
    first_row, *other_rows = collect_sorted_tuples(
        cast_to_types(text, TYPES), "pitcher_id", "season", "name", "day", "at", "vaa"
    )
    assert first_row[:5] == (
        1,
        2024,
        'Vex, "Ace" ',
        date(2024, 7, 6),
        datetime(2024, 7, 7, 9, 8, 27, tzinfo=timezone.utc),
    )
    assert math.isnan(first_row[5])
    assert other_rows == [
        (2, 2024, None, None, None, None),
        (3, None, "Zoë", None, None, -5.0),
        (4, 2025, None, None, None, 15.0),
    ]


def test_large_file_parsing_returns_same_rows(spark, text, monkeypatch):
    monkeypatch.setattr(release_csv, "MAX_BYTES_PARSED_IN_PLACE", 1)
    assert collect_sorted_tuples(
        make_release_df(spark, MEMBERS)
    ) == collect_sorted_tuples(text)


def test_reads_files_with_different_headers_in_one_scan(spark, tmp_path):
    contents = {
        "a.csv": "x,y\n1,2,surplus",
        "b.csv": "z,Y,x\n3,4,5",
        "c.csv": "\ufeffz\n6",
    }
    spark.createDataFrame(
        contents.items(), "file_name string, content string"
    ).write.parquet(str(tmp_path / "archive"))
    raw_df = read_release(spark.read.parquet(str(tmp_path / "archive")))
    assert raw_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert raw_df.columns == ["x", "y", "z"]
    assert set(map(tuple, raw_df.collect())) == {
        ("1", "2", None),
        ("5", "4", "3"),
        (None, None, "6"),
    }


def test_rejects_header_with_duplicate_columns(spark):
    with pytest.raises(ValueError, match="twice"):
        make_release_df(spark, {"a.csv": "x,y,X\n1,2,3"})


def test_single_malformed_field_changes_inferred_type(text):
    assert collect_sorted_tuples(reconcile_schema(text, TYPES)) == [
        ("at", "timestamp", "timestamp", False, 1, 3),
        ("day", "text", "date", True, 2, 2),
        ("name", "text", "text", False, 2, 2),
        ("pitcher_id", "integer", "integer", False, 4, 0),
        ("season", "text", "integer", True, 4, 0),
        ("vaa", "number", "number", False, 3, 1),
    ]


def test_import_replaces_silver_only_when_overwrite_is_enabled(namespace, text):
    import_release(namespace, text.select("name"))
    report = import_release(namespace, text)
    with pytest.raises(TableExistsError):
        import_release(namespace, text.limit(1), overwrite=False)
    assert (report.rows, len(report.examples)) == (4, 4)
    assert collect_sorted_tuples(compute_silver_coverage(namespace)) == [
        (None, 1, 1),
        (2024, 2, 2),
        (2025, 1, 1),
    ]


def test_rejects_export_without_data_files(spark, tmp_path):
    with pytest.raises(NoRowsError):
        make_release_df(spark, {"__MACOSX/a.csv": HEADER, "a.csv.txt": HEADER})
    (tmp_path / "__MACOSX").mkdir()
    (tmp_path / "__MACOSX" / "a.csv").write_text(HEADER)
    with pytest.raises(NoRowsError):
        read_csv_text(spark, str(tmp_path))
