"""Readers for a data directory that stores each table as a `<name>.parquet` file or directory."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from moundworks.cluster import new_scratch_path
from moundworks.errors import MissingTableError
from moundworks.storage import SharedPath

# Input size limit per micro-batch. Bounds how much is reprocessed after a restart.
BATCH_BYTES = 2**40

# By default, Spark skips late-arriving files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def sql_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", str(text)) + "'"


def create_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a Parquet directory as an external table, unless a table with that name exists."""
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_clause} LOCATION {sql_literal(location)}"
    )


def file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BATCH_BYTES,
) -> DataStreamReader:
    """Return a stream reader that processes every new file once, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, raising `MissingTableError` if it does not exist."""
    path = f"{data_dir}/{name}.parquet"
    if not SharedPath(spark, path).exists():
        raise MissingTableError(f"There is no table {name} in {data_dir}.")
    return spark.read.parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read a table from `data_dir` as a file stream."""
    # File streams accept a directory or a glob, but not a single file. This glob matches a file or a directory.
    path_glob = (
        re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir)) + f"/{{{name}.parquet}}"
    )
    reader = file_stream_reader(spark, files_per_batch, bytes_per_batch)
    return reader.schema(read_table(spark, data_dir, name).schema).parquet(path_glob)


def stream_in_batches(
    spark: SparkSession, data_dir: str, name: str, num_batches: int
) -> DataFrame:
    """Stream an entire table in approximately `num_batches` micro-batches.

    Micro-batches contain whole files, so a table with too few files is first rewritten into smaller ones.
    """
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < num_batches:
        data_dir = new_scratch_path(spark, "batches")
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{data_dir}/{name}.parquet"
        )
        SharedPath(spark, data_dir).discard_on_exit()
        df = read_table(spark, data_dir, name)
    return stream_table(
        spark, data_dir, name, math.ceil(len(df.inputFiles()) / num_batches)
    )
