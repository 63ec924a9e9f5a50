"""Raw landing directory with one JSON document per game, laid out as `season=<year>/<name>.json`."""

from __future__ import annotations

import logging
import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_micros,
    unix_micros,
)

from moundworks.cluster import is_local, ship_package, with_settings
from moundworks.sources.parquet import file_stream_reader
from moundworks.storage import SharedPath

log = logging.getLogger(__name__)

# Limits the number of files planned per micro-batch, and how much is reprocessed after a restart.
FILES_PER_BATCH = 100_000

# Spark's default Arrow batches hold up to 10,000 rows, far more whole documents than a writer needs at once.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**20}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Object stores do not allow setting the modification time, and local disks report only milliseconds. A timestamp
# that cannot be preserved is encoded in the file name instead, in microseconds: `<name>@<micros>.json`.
_FILENAME_TIMESTAMP_PATTERN = r"@(-?\d+)(?=\.json\z)"


def game_file_path(season: Column, game_pk: Column) -> Column:
    """Return the path for a game's first fetch, relative to the raw directory."""
    return format_string("season=%d/game_data_%d.json", season, game_pk)


def land_files(files: DataFrame, folder: str) -> int:
    """Write each row's `body` to its relative `file_path` in `folder` and return the number of new files.

    Writes run on the executors. Existing files are skipped, so reruns and task retries are idempotent.
    If present, `file_modification_time` is preserved and later reported by `stream_feed_files`.
    """
    spark = files.sparkSession
    ship_package(spark)
    target = SharedPath(spark, folder)
    if str(target).startswith("file:") and not is_local(spark):
        log.warning(
            "Each executor writes to its own %s, so it must be a mount that all of them share.",
            target,
        )
    target.make_folder()
    has_mtime = "file_modification_time" in files.columns
    mtime_micros = (
        unix_micros("file_modification_time") if has_mtime else lit(None).cast("bigint")
    )
    counts_df = files.select(
        "file_path", col("body").cast("binary"), mtime_micros.alias("micros")
    ).mapInArrow(partial(_land_batches, str(target)), "files bigint")
    with with_settings(spark, _SMALL_ARROW_BATCH_CONF):
        return counts_df.agg(F.sum("files")).first()[0] or 0


def stream_feed_files(
    spark: SparkSession, raw_folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files in `raw_folder` as rows of `file_path`, `file_modification_time` and `body`.

    Files are read whole, so multiline and malformed documents each produce a single row.
    """
    files_df = (
        file_stream_reader(spark, files_per_batch or FILES_PER_BATCH)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.json")
        .load(f"{raw_folder}/season=*")
    )
    encoded_mtime = timestamp_micros(
        regexp_extract("path", _FILENAME_TIMESTAMP_PATTERN, 1).try_cast("bigint")
    )
    return files_df.select(
        regexp_replace(
            substring_index("path", "/", -2), _FILENAME_TIMESTAMP_PATTERN, ""
        ).alias("file_path"),
        coalesce(encoded_mtime, "modificationTime").alias("file_modification_time"),
        col("content").cast("string").alias("body"),
    )


def _land_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if folder.startswith("file:"):
        filesystem, root = fs.LocalFileSystem(), folder.removeprefix("file:")
    else:
        filesystem, root = fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))
    for batch in batches:
        rows = ([value.as_py() for value in row] for row in zip(*batch.columns))
        num_written = sum(
            _land_file(filesystem, PurePosixPath(root), *row) for row in rows
        )
        yield pa.record_batch({"files": [num_written]})


def _land_file(
    files: fs.FileSystem,
    root: PurePosixPath,
    name: str,
    body: bytes,
    mtime_micros: int | None,
) -> bool:
    relative_path = PurePosixPath(name)
    if relative_path.is_absolute() or ".." in relative_path.parts:
        raise ValueError(f"The file path {name!r} leads out of the target folder.")
    target = root / relative_path
    can_set_mtime = (
        mtime_micros is not None
        and mtime_micros % 1000 == 0
        and isinstance(files, fs.LocalFileSystem)
    )
    if mtime_micros is not None and not can_set_mtime:
        target = target.with_stem(f"{target.stem}@{mtime_micros}")
    if files.get_file_info(str(target)).type != fs.FileType.NotFound:
        return False
    # Readers skip dot-prefixed files, so they never see a partial write.
    temp_path = str(target.with_name(f".{uuid.uuid4().hex}"))
    files.create_dir(str(target.parent))
    with files.open_output_stream(temp_path, compression=None) as stream:
        stream.write(body)
    if can_set_mtime:
        os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
    files.move(temp_path, str(target))
    return True
