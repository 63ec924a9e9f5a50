"""Utilities for running safely on a cluster: shared scratch space, size-checked broadcasts, code distribution."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moundworks.storage import SharedPath

T = TypeVar("T")

BROADCAST_LIMIT_BYTES = 8 * 2**20
BROADCAST_LIMIT_ROWS = 200_000

# Parquet options for rows that may contain long arrays, since readers decode a whole row group at once.
SMALL_ROW_GROUPS = {"parquet.block.size": 16 * 2**20}

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()
_temp_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "short_lived", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives executor loss.

    It is configured by `spark.checkpoint.dir`. Only a local session may leave that unset, in which
    case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="moundworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/moundworks/{label}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` to the shared directory and read it back.

    This truncates its lineage in a way that survives executor loss. The files are kept until the
    application or the enclosing `short_lived_scratch` block exits.
    """
    return _store(frame, label, partition_by)[0]


@contextmanager
def temporary_copy(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `frame` and delete the copy on exit. Other data materialized in the block is kept."""
    materialized_df, location = _store(frame, label)
    try:
        yield materialized_df
    finally:
        location.discard()


@contextmanager
def mounted_scratch(spark: SparkSession, label: str) -> Iterator[str | None]:
    """Yield a temporary shared directory as a local path for tasks, or None if shared storage is not mounted."""
    location = SharedPath(spark, new_scratch_path(spark, label))
    if not str(location).startswith("file:"):
        yield None
        return
    location.make_folder()
    try:
        yield str(location).removeprefix("file:")
    finally:
        location.discard()


def broadcast_if_small(frame: DataFrame, label: str) -> DataFrame:
    """Prepare the smaller side of a join whose larger side may have hot keys.

    The DataFrame is materialized, then broadcast if it is within both `BROADCAST_LIMIT_BYTES` and
    `BROADCAST_LIMIT_ROWS`. Otherwise the join shuffles two plain inputs, which is the plan shape Spark
    needs to split skewed partitions.
    """
    materialized_df, is_small = materialize_and_check_size(frame, label)
    return broadcast(materialized_df) if is_small else materialized_df


def materialize_and_check_size(frame: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is within both broadcast limits."""
    df, location = _store(frame, label)
    return (
        df,
        location.size() <= BROADCAST_LIMIT_BYTES
        and df.coalesce(1).count() <= BROADCAST_LIMIT_ROWS,
    )


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete all data materialized within the block on exit. It must not be read afterwards."""
    paths: list[SharedPath] = []
    token = _temp_paths.set(paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for location in paths:
            location.discard()


def _store(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, SharedPath]:
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.options(**SMALL_ROW_GROUPS).partitionBy(*partition_by).parquet(path)
    location = SharedPath(spark, path)
    if (paths := _temp_paths.get()) is None:
        location.discard_on_exit()
    else:
        paths.append(location)
    return spark.read.schema(frame.schema).parquet(path), location


def repartition_small_scan(
    frame: DataFrame, batch_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged.

    A stream's partitions cannot be counted, so pass a batch read of the same files as `batch_df`.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        (frame if batch_df is None else batch_df).select().rdd.getNumPartitions()
    )
    return frame.repartition(num_cores) if 2 * num_partitions <= num_cores else frame


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few report or metadata rows. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def with_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for the Spark config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark config values, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, even where it is not installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            pending = [(__spec__.parent, resources.files(__spec__.parent))]
            while pending:
                name, entry = pending.pop()
                if entry.is_dir():
                    pending += [
                        (f"{name}/{child.name}", child) for child in entry.iterdir()
                    ]
                elif name.endswith(".py"):
                    archive.writestr(name, entry.read_bytes())
        zip_path = SharedPath(spark, new_scratch_path(spark, "package") + ".zip")
        zip_path.write_bytes(zip_buffer.getvalue())
        zip_path.discard_on_exit()
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_contexts.add(spark.sparkContext)
