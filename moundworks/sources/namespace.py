"""Catalog namespace for the tables, streaming checkpoints and saved models of all jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from moundworks.cluster import new_scratch_path, short_lived_scratch, with_defaults
from moundworks.errors import MissingTableError, TableExistsError, require_columns
from moundworks.sources.parquet import (
    BATCH_BYTES,
    create_external_table,
    file_stream_reader,
    sql_literal,
)
from moundworks.sources.published import WRITE_MODE, WRITE_NUMBER, PublishedTable
from moundworks.storage import SharedPath

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Namespace:
    """A catalog schema of Parquet tables, each stored in a directory of the same name under `location`.

    The schema is created if it does not exist. Tables written to the location by an earlier session are
    registered in the catalog on first use, so jobs can resume without a persistent metastore.
    Tables created by `write` are backed by `PublishedTable`. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name.strip()
        if not re.fullmatch(r"\w+(\.\w+)?", self.name, re.ASCII):
            raise ValueError(
                f"The target must be 'schema' or 'catalog.schema', not {name!r}."
            )
        location_clause = f" LOCATION {sql_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name}{location_clause}")
        self.location = unquote(
            spark.catalog.getDatabase(self.name).locationUri
        ).rstrip("/")
        self._published: dict[str, PublishedTable] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Namespace:
        """Create an empty, uniquely named namespace in the cluster's shared directory."""
        return cls(
            spark, f"{prefix}_{uuid.uuid4().hex[:12]}", new_scratch_path(spark, prefix)
        )

    def qualified(self, table: str) -> str:
        if not re.fullmatch(r"\w+", table, re.ASCII):
            raise ValueError(f"{table!r} is not a table name.")
        return f"{self.name}.{table}"

    def path(self, *parts: str) -> str:
        return "/".join((self.location, *parts))

    @property
    def raw_folder(self) -> str:
        """Default landing directory for raw game files."""
        return self.path("raw-feeds")

    def published(self, table: str) -> PublishedTable:
        """Return the table's `PublishedTable`. Only tables created by `write` have commits and a change feed."""
        published_table = PublishedTable(
            self.spark, self.qualified(table), self.path("published", table)
        )
        return self._published.setdefault(table, published_table)

    def exists(self, table: str) -> bool:
        if self.published(table).show_in_catalog():
            return True
        return self.spark.catalog.tableExists(self.qualified(table)) or self._adopt(
            table
        )

    def require(self, table: str) -> None:
        if not self.exists(table):
            raise MissingTableError(f"There is no table {self.qualified(table)} yet.")

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, including rows added by streams and other sessions."""
        self.require(table)
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def count(self, table: str) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read(table).count() if self.exists(table) else 0

    def describe(self, table: str, description: str) -> None:
        self.spark.sql(
            f"COMMENT ON TABLE {self.qualified(table)} IS {sql_literal(description)}"
        )

    def create(
        self, table: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            SharedPath(self.spark, self.path(table)).make_folder()
            create_external_table(
                self.spark,
                self.qualified(table),
                self.path(table),
                schema,
                partition_by,
            )

    def write(
        self,
        df: DataFrame,
        table: str,
        *,
        overwrite: bool = False,
        description: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Publish `df` as the table.

        If the table exists, atomically replace its data and schema when `overwrite` is set, and raise otherwise.
        """
        if not overwrite and self.exists(table):
            raise TableExistsError(
                f"{self.qualified(table)} exists and overwriting is off."
            )
        self.published(table).overwrite(df, partition_by, description)

    def append(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df`, matching columns by name and creating the table if needed."""
        if self.published(table).writes():
            self.published(table).append(df)
            return
        if self._belongs_to_stream(table):
            raise TableExistsError(
                f"{self.qualified(table)} belongs to a stream, whose log would hide these rows."
            )
        self.create(table, df.schema, partition_by)
        columns = self.read(table).columns
        require_columns(df, columns, self.qualified(table))
        df.select(*columns).write.insertInto(self.qualified(table))

    def replace_partitions(
        self, df: DataFrame, table: str, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self.create(table, df.schema, partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path(table))
        self.spark.catalog.recoverPartitions(self.qualified(table))

    def clear_days(self, table: str, partition_by: str, days: Iterable[date]) -> None:
        """Truncate the partitions for `days`, skipping any that do not exist."""
        partition_dirs = SharedPath(self.spark, self.path(table)).children()
        for day in (day for day in days if f"{partition_by}={day}" in partition_dirs):
            null_columns = ", ".join(
                "NULL" for column in self.read(table).columns if column != partition_by
            )
            partition = f"{self.qualified(table)} PARTITION ({partition_by} = '{day}')"
            self.spark.sql(
                f"INSERT OVERWRITE {partition} SELECT {null_columns} LIMIT 0"
            )

    def stream(
        self,
        table: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = BATCH_BYTES,
        with_history: bool = False,
    ) -> DataFrame:
        """Read the table as a stream. Each consumer receives only the rows written since its last run.

        If `with_history` is set, a published table also returns rows that have since been overwritten,
        along with each row's `write_number` and `write_mode`.
        """
        self.require(table)
        reader = file_stream_reader(self.spark, files_per_batch, bytes_per_batch)
        published = self.published(table)
        if not published.writes():
            return reader.table(self.qualified(table))
        if with_history:
            return published.stream(reader, published.writes())
        return published.stream(reader, published.current_writes()).drop(
            WRITE_NUMBER, WRITE_MODE
        )

    def append_stream(
        self, stream_df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append all available rows of `stream_df` to the table exactly once, blocking until done.

        The stream must be the table's only writer: the file sink's commit log would hide any other rows.
        """
        has_checkpoint = SharedPath(self.spark, self._progress(table)).exists()
        if has_checkpoint and not self._belongs_to_stream(table):
            raise TableExistsError(
                f"{self.qualified(table)} was replaced since this stream last wrote to it."
            )
        if not has_checkpoint and self.exists(table) and not self.read(table).isEmpty():
            raise TableExistsError(
                f"{self.qualified(table)} holds rows that this stream did not write."
            )
        self.create(table, stream_df.schema, partition_by)
        writer = stream_df.writeStream.format("parquet").partitionBy(*partition_by)
        self._run_until_caught_up(writer.option("path", self.path(table)), table)
        self.spark.catalog.refreshTable(self.qualified(table))

    def for_each_batch(
        self,
        stream_df: DataFrame,
        consumer: str,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call `handler` with each available micro-batch and its batch ID, blocking until done.

        An interrupted batch is replayed with the same ID. Failures propagate to the caller.
        Scratch data written by `handler` is cleaned up after each batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch():
                handler(batch_df, batch_id)

        self._run_until_caught_up(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            consumer,
        )

    def has_finished_a_batch(self, consumer: str) -> bool:
        return any(
            map(
                str.isdigit,
                SharedPath(
                    self.spark, f"{self._progress(consumer)}/commits"
                ).children(),
            )
        )

    def _belongs_to_stream(self, table: str) -> bool:
        has_commit_log = SharedPath(
            self.spark, self.path(table, "_spark_metadata")
        ).exists()
        return has_commit_log and not self.published(table).writes()

    def _progress(self, consumer: str) -> str:
        return self.path("stream-progress", consumer)

    def _run_until_caught_up(self, writer: DataStreamWriter, consumer: str) -> None:
        # Cap listing parallelism, or Spark launches one task per file in a batch just to look up its size.
        with with_defaults(
            self.spark,
            {_LISTING_PARALLELISM_KEY: 2 * self.spark.sparkContext.defaultParallelism},
        ):
            writer.trigger(availableNow=True).start(
                checkpointLocation=self._progress(consumer)
            ).awaitTermination()

    def _adopt(self, table: str) -> bool:
        """Register the table's directory in the catalog if it contains committed data."""
        entries = SharedPath(self.spark, self.path(table)).children()
        if all(entry.startswith(("_", ".")) for entry in entries):
            return False
        try:
            self.spark.catalog.createTable(
                self.qualified(table), self.path(table), "parquet"
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
        if any("=" in entry for entry in entries):
            self.spark.catalog.recoverPartitions(self.qualified(table))
        return True
