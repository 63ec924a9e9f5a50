"""Model registry: numbered versions, their tags and the aliases that jobs use to look them up."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from moundworks.cluster import create_small_df
from moundworks.models.forest import MAX_NODES
from moundworks.models.model import TreeModel
from moundworks.sources.namespace import Namespace

MODEL_NAME = "fastball_run_value"
CHAMPION = "champion"

# Supported version tags and the data type each is cast to on read.
TAG_TYPES = {
    "environment": "string",
    "evaluation_season": "int",
    "promotion_status": "string",
    "workflow": "string",
    "model_path": "string",
}

_MODELS = "registered_models"
_TAGS = "model_tags"
_ALIAS_MOVES = "model_alias_moves"
_MODEL_COLUMNS = (
    "version_number",
    "model_name",
    "created_at",
    "input_names",
    "base_score",
    "nodes",
)
_LOG_SCHEMAS = {
    _TAGS: "entry bigint, version_number bigint, tag string, value string",
    _ALIAS_MOVES: "entry bigint, model_alias string, version_number bigint",
}


@dataclass(frozen=True)
class AliasedModel:
    """The model version an alias pointed to when it was resolved. Later alias updates do not affect it."""

    alias: str
    name: str
    version: int
    model: TreeModel


def resolve_aliases(versions: DataFrame, aliases: DataFrame) -> list[AliasedModel]:
    """Load the model version for each row of `aliases`, sorted by alias."""
    version_by_alias = dict(aliases.select("model_alias", "version_number").collect())
    is_loadable = col("version_number").isin(list(version_by_alias.values())) & (
        size("nodes") <= MAX_NODES
    )
    models_table = versions.filter(is_loadable).select(*_MODEL_COLUMNS).toArrow()
    index_by_version = {
        version: index
        for index, version in enumerate(models_table["version_number"].to_pylist())
    }
    resolved = []
    for alias, version in sorted(version_by_alias.items()):
        if version not in index_by_version:
            raise LookupError(
                f"Version {version} ({alias}) is absent or has over {MAX_NODES} nodes."
            )
        row = {
            name: models_table[name][index_by_version[version]]
            for name in models_table.column_names
        }
        nodes = pa.Table.from_struct_array(row["nodes"].values)
        model = TreeModel(
            tuple(row["input_names"].as_py()), row["base_score"].as_py(), nodes
        )
        resolved.append(AliasedModel(alias, row["model_name"].as_py(), version, model))
    return resolved


def resolve_alias(
    versions: DataFrame, aliases: DataFrame, alias: str = CHAMPION
) -> AliasedModel:
    """Load the model version that `alias` points to."""
    resolved = resolve_aliases(versions, aliases.filter(col("model_alias") == alias))
    if not resolved:
        raise LookupError(f"No model version has the alias {alias!r}.")
    return resolved[0]


class Registry:
    """The model registry for a namespace.

    Its tables are append-only, and the latest entry for a tag or alias takes precedence. A failed write
    therefore cannot corrupt existing registrations, and the full promotion history is preserved.
    """

    def __init__(self, namespace: Namespace):
        self._namespace = namespace

    def import_from(self, versions: DataFrame, aliases: DataFrame) -> None:
        """Initialize the registry from DataFrames with the schemas of `versions()` and `aliases()`."""
        self._namespace.write(versions.select(*_MODEL_COLUMNS), _MODELS)
        tag_columns = [
            col(name).cast("string") for name in TAG_TYPES if name in versions.columns
        ]
        tags = versions.select("version_number", *tag_columns).unpivot(
            "version_number", None, "tag", "value"
        )
        for table, df in ((_TAGS, tags.dropna()), (_ALIAS_MOVES, aliases)):
            self._namespace.write(df.withColumn("entry", lit(0).cast("bigint")), table)

    def versions(self) -> DataFrame:
        """Return one row per version, with its trees and a column for each tag."""
        latest_tag_exprs = [
            max_by("value", when(col("tag") == name, col("entry")))
            .cast(data_type)
            .alias(name)
            for name, data_type in TAG_TYPES.items()
        ]
        tags = self._log(_TAGS).groupBy("version_number").agg(*latest_tag_exprs)
        return self._namespace.read(_MODELS).join(tags, "version_number", "left")

    def aliases(self) -> DataFrame:
        """Return one row per alias, with the version it currently points to."""
        current_version = max_by("version_number", "entry").alias("version_number")
        return self._log(_ALIAS_MOVES).groupBy("model_alias").agg(current_version)

    def listing(self) -> DataFrame:
        """Return `versions()` without the trees, adding each version's sorted `aliases`."""
        alias_names = sort_array(collect_list("model_alias")).alias("aliases")
        return (
            self.versions()
            .drop("base_score", "nodes")
            .join(
                self.aliases().groupBy("version_number").agg(alias_names),
                "version_number",
                "left",
            )
            .withColumn("aliases", coalesce("aliases", array()))
        )

    def resolve(self, alias: str = CHAMPION) -> AliasedModel:
        return resolve_alias(self._namespace.read(_MODELS), self.aliases(), alias)

    def register(self, model: TreeModel, name: str = MODEL_NAME) -> int:
        """Register the model as the next version and return its version number."""
        version = self._next(_MODELS, "version_number")
        nodes = model.nodes.to_struct_array().combine_chunks()
        row = {
            "version_number": [version],
            "model_name": [name],
            "input_names": [model.inputs],
            "base_score": [model.base_score],
            "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
        }
        version_df = self._namespace.spark.createDataFrame(pa.table(row))
        version_df = version_df.withColumn("created_at", current_timestamp())
        self._namespace.append(version_df.select(*_MODEL_COLUMNS), _MODELS)
        return version

    def move_alias(self, alias: str, version: int) -> int | None:
        """Point `alias` at `version` to promote or roll back a model. Return its previous version, if any."""
        if (
            self._namespace.read(_MODELS)
            .filter(col("version_number") == version)
            .isEmpty()
        ):
            raise LookupError(f"There is no model version {version}.")
        previous = self.aliases().filter(col("model_alias") == alias).first()
        self._record(_ALIAS_MOVES, [{"model_alias": alias, "version_number": version}])
        return previous.version_number if previous else None

    def tag(self, version: int, tags: Mapping[str, object]) -> None:
        if unknown := sorted(set(tags) - set(TAG_TYPES)):
            raise ValueError(f"Unknown tags: {', '.join(unknown)}")
        rows = [
            {"version_number": version, "tag": tag, "value": str(value)}
            for tag, value in tags.items()
        ]
        self._record(_TAGS, rows)

    def _log(self, table: str) -> DataFrame:
        if self._namespace.exists(table):
            return self._namespace.read(table)
        return create_small_df(self._namespace.spark, [], _LOG_SCHEMAS[table])

    def _record(self, table: str, rows: list[dict]) -> None:
        entry_number = self._next(table, "entry")
        entries = [{**row, "entry": entry_number} for row in rows]
        self._namespace.append(
            create_small_df(self._namespace.spark, entries, _LOG_SCHEMAS[table]), table
        )

    def _next(self, table: str, sequence_column: str) -> int:
        if not self._namespace.exists(table):
            return 1
        return (
            self._namespace.read(table).agg(F.max(sequence_column)).first()[0] or 0
        ) + 1
