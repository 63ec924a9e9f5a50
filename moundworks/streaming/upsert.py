"""Merge-on-read tables for streaming upserts, with write cost proportional to the batch size.

Each batch is appended to a log, and a view deduplicates the log at read time. Once the appended data
is as large as the base data, a batch compacts the log in a single atomic overwrite instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from moundworks.sources.namespace import Namespace

# Minimum number of appends between compactions, regardless of table size.
APPENDS_PER_COMPACTION = 16


def build_dedup_sql(
    columns: Sequence[str], key: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build SQL that keeps the row of `{rows}` with the highest `order_by` per key, aggregating before the shuffle."""
    key_sql = ", ".join(key)
    value_sql = ", ".join(name for name in columns if name not in key)
    max_by_sql = f"max_by(struct({value_sql}), struct({', '.join(order_by)}))"
    subquery = (
        f"SELECT {key_sql}, {max_by_sql} AS winner FROM {{rows}} GROUP BY {key_sql}"
    )
    return f"SELECT {', '.join(name if name in key else f'winner.{name}' for name in columns)} FROM ({subquery})"


class MergeOnReadTable:
    """A view named `table` that runs `dedup_sql` with its log as `{rows}`. The view and log are created if missing."""

    def __init__(
        self, namespace: Namespace, table: str, schema: StructType, dedup_sql: str
    ):
        self._namespace = namespace
        self._table = table
        self._resolution = dedup_sql
        self._log = namespace.published(f"{table}_log")
        if not self._log.show_in_catalog():
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            self._log.overwrite(namespace.spark.range(0).select(*null_columns))
        view_sql = dedup_sql.format(rows=namespace.qualified(f"{table}_log"))
        namespace.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {namespace.qualified(table)} AS {view_sql}"
        )

    def read(self) -> DataFrame:
        return self._namespace.read(self._table)

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Apply the table's deduplication query to `rows` alone, without reading the log."""
        return rows.sparkSession.sql(self._resolution, rows=rows)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the log in a single pass. Replaying a batch is a no-op."""
        base_write, *appends = writes = self._log.current_writes()
        if self._log.details(writes[-1])["label"] == batch_id:
            return
        compaction_due = appends and len(appends) % APPENDS_PER_COMPACTION == 0
        if compaction_due and sum(map(self._log.size, appends)) >= self._log.size(
            base_write
        ):
            self._log.overwrite(rows.unionByName(self.read()), label=batch_id)
        else:
            self._log.append(rows, label=batch_id)
