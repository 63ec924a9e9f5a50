"""Parquet tables with atomic overwrites and a change data feed.

Each write goes to a new directory and is committed by adding a small entry to the table's commit log. An
overwrite starts a new generation, which later appends extend. Readers query a view that is repointed to
the committed writes of the latest generation. They therefore see either the old or the new snapshot, and
failed writes are never visible. Older generations are retained as the source of the change feed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count, zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from moundworks.errors import require_columns
from moundworks.sources.parquet import create_external_table, sql_literal
from moundworks.storage import SharedPath

GENERATION = "generation"
WRITE_NUMBER = "write_number"
WRITE_MODE = "write_mode"
OVERWRITE, APPEND = "overwrite", "append"


class Write(NamedTuple):
    """A write identifier. Numbers start at 1, and a generation takes the number of the overwrite that started it."""

    number: int
    generation: int


class PublishedTable:
    """A table exposed as the view `name` over the committed writes in `location`. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark = spark
        self._name = name
        self._folder = location
        self._shown: Write | None = None

    def writes(self) -> list[Write]:
        """Return all committed writes in commit order."""
        entries = self._path("_log").children()
        return sorted(
            Write(*map(int, entry.split("-")))
            for entry in entries
            if not entry.startswith(".")
        )

    def current_writes(self) -> list[Write]:
        writes = self.writes()
        return [write for write in writes if write.generation == writes[-1].generation]

    def details(self, write: Write) -> dict:
        """Return commit metadata: the table's `schema`, `partition_by` and `description`, and the write's `label`."""
        return self._entry(write).read_json()

    def size(self, write: Write) -> int:
        return self._data(write).size()

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        description: str | None = None,
        label: object = None,
    ) -> None:
        if reserved_columns := {GENERATION, WRITE_NUMBER, WRITE_MODE}.intersection(
            df.columns
        ):
            raise ValueError(
                f"A published table cannot have a column named {' or '.join(sorted(reserved_columns))}."
            )
        schema = df.schema.toNullable().jsonValue()
        metadata = {
            "schema": schema,
            "partition_by": partition_by,
            "description": description,
            "label": label,
        }
        self._add(df, None, metadata)

    def append(self, df: DataFrame, label: object = None) -> None:
        """Append `df`, matching columns by name and casting them to the table's schema."""
        last_write = self.writes()[-1]
        schema = self._schema(last_write)
        require_columns(df, schema.names, self._name)
        self._add(
            df.to(schema),
            last_write.generation,
            self.details(last_write) | {"label": label},
        )

    def show_in_catalog(self) -> bool:
        """Sync the view with the latest commits, including those of other sessions. Return False if there are none."""
        writes = self.current_writes()
        if writes and writes[-1] != self._shown:
            catalog = self._spark.catalog
            description = self.details(writes[-1])["description"]
            columns = ", ".join(_quoted_names(self._schema(writes[-1])))
            query = f"SELECT {columns} FROM {self._generation_table(writes[-1])} WHERE {_build_write_filter(writes)}"
            if (
                catalog.tableExists(self._name)
                and catalog.getTable(self._name).tableType == "EXTERNAL"
            ):
                # Dropping an external table removes only its catalog entry, not its data files.
                self._spark.sql(f"DROP TABLE {self._name}")
            self._spark.sql(
                f"{'ALTER' if catalog.tableExists(self._name) else 'CREATE'} VIEW {self._name} AS {query}"
            )
            if description:
                self._spark.sql(
                    f"ALTER VIEW {self._name} SET TBLPROPERTIES ('comment' = {sql_literal(description)})"
                )
            self._shown = writes[-1]
        return bool(writes)

    def stream(self, reader: DataStreamReader, writes: Sequence[Write]) -> DataFrame:
        """Stream the rows of `writes`, with their `write_number` and `write_mode`."""
        schema = self._schema(writes[-1])
        schema_with_partitions = (
            StructType([*schema])
            .add(GENERATION, "integer")
            .add(WRITE_NUMBER, "integer")
        )
        df = (
            reader.schema(schema_with_partitions)
            .parquet(self._folder)
            .filter(_build_write_filter(writes))
        )
        return df.select(
            *_quoted_names(schema), WRITE_NUMBER, _write_mode_column(col(GENERATION))
        )

    def changes(self, after: int = 0, up_to: int | None = None) -> DataFrame:
        """Return the change feed for writes numbered from `after` (exclusive) to `up_to` (inclusive).

        Each record has `write_number`, `write_mode`, `change_type` and the table's columns. Every written row
        is an insert, and an overwrite also emits a delete for every row previously in the table.
        """
        writes = [
            write for write in self.writes() if up_to is None or write.number <= up_to
        ]
        overwrites = [write for write in writes if write.number == write.generation]
        change_dfs = []
        for overwrite, next_overwrite in zip_longest(overwrites, overwrites[1:]):
            if next_overwrite and next_overwrite.number <= after:
                continue
            df = self._spark.table(self._generation_table(overwrite)).filter(
                _build_write_filter(writes)
            )
            df = df.select(
                WRITE_NUMBER,
                _write_mode_column(lit(overwrite.number)),
                *_quoted_names(self._schema(overwrite)),
            )
            change_dfs.append(
                df.filter(col(WRITE_NUMBER) > after).withColumn(
                    "change_type", lit("insert")
                )
            )
            if next_overwrite:
                delete_metadata = {
                    WRITE_NUMBER: next_overwrite.number,
                    WRITE_MODE: OVERWRITE,
                    "change_type": "delete",
                }
                change_dfs.append(
                    df.withColumns(
                        {name: lit(value) for name, value in delete_metadata.items()}
                    )
                )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            change_dfs,
        )

    def fetch_changes(
        self, consumer: str, handler: Callable[[DataFrame], None]
    ) -> None:
        """Call `handler` with any changes since the consumer's offset, and commit the new offset once it returns."""
        offset = max(map(int, self._path("_readers", consumer).children()), default=0)
        if (
            latest_offset := max((write.number for write in self.writes()), default=0)
        ) > offset:
            handler(self.changes(offset, latest_offset))
            self._path("_readers", consumer, str(latest_offset)).write_bytes(b"")

    def _add(self, df: DataFrame, generation: int | None, metadata: dict) -> None:
        last_write = max(self.writes(), default=Write(0, 0))
        # Skip write numbers that have orphaned files from a failed writer.
        for number in count(last_write.number + 1):
            if not any(
                self._data(Write(number, gen)).children()
                for gen in (last_write.generation, number)
            ):
                break
        write = Write(number, generation or number)
        df.write.mode("append").partitionBy(*metadata["partition_by"]).parquet(
            str(self._data(write))
        )
        self._entry(write).write_json(metadata)
        self.show_in_catalog()

    def _generation_table(self, write: Write) -> str:
        name = f"{self._name}__{write.generation}"
        partition_by = [WRITE_NUMBER, *self.details(write)["partition_by"]]
        path = str(self._path(f"{GENERATION}={write.generation}"))
        create_external_table(
            self._spark,
            name,
            path,
            self._schema(write).add(WRITE_NUMBER, "integer"),
            partition_by,
        )
        self._spark.catalog.recoverPartitions(name)
        return name

    def _schema(self, write: Write) -> StructType:
        return StructType.fromJson(self.details(write)["schema"])

    def _entry(self, write: Write) -> SharedPath:
        return self._path("_log", f"{write.number}-{write.generation}")

    def _data(self, write: Write) -> SharedPath:
        return self._path(
            f"{GENERATION}={write.generation}", f"{WRITE_NUMBER}={write.number}"
        )

    def _path(self, *parts: str) -> SharedPath:
        return SharedPath(self._spark, "/".join((self._folder, *parts)))


def _quoted_names(schema: StructType) -> list[str]:
    return [f"`{name}`" for name in schema.names]


def _build_write_filter(writes: Sequence[Write]) -> str:
    return f"{WRITE_NUMBER} IN ({', '.join(str(write.number) for write in writes)})"


def _write_mode_column(generation: Column) -> Column:
    return (
        when(col(WRITE_NUMBER) == generation, OVERWRITE)
        .otherwise(APPEND)
        .alias(WRITE_MODE)
    )
