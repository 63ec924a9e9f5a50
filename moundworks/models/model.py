"""Model types for batch inference: custom models, registered tree models and models trained by this package."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, pandas_udf, struct

from moundworks.cluster import ship_package, create_small_df
from moundworks.errors import require_columns
from moundworks.models.features import (
    FeatureContract,
    feature_value,
    get_feature_source,
)
from moundworks.models.forest import Forest
from moundworks.models.recipes import Recipe
from moundworks.storage import SharedPath

EXAMPLE_ROWS = 10

BatchPredictor = Callable[[pd.DataFrame], Sequence[float]]


@dataclass(frozen=True)
class CustomModel:
    """A user-supplied model. `predict` maps a pandas DataFrame of `inputs`, in that order, to predictions."""

    inputs: tuple[str, ...]
    predict: BatchPredictor

    def batch_predictor(self, rows: DataFrame) -> BatchPredictor:
        """Return a function that scores pandas batches of model inputs on the executors."""
        check_signature(rows, self.inputs)
        return self.predict

    def prediction(self, rows: DataFrame) -> Column:
        """Return the prediction column for `rows`."""
        predict = self.batch_predictor(rows)

        @pandas_udf("double")
        def predict_batch(inputs: pd.DataFrame) -> pd.Series:
            return pd.Series(np.asarray(predict(inputs), float))

        return predict_batch(struct(*self.inputs))


@dataclass(frozen=True)
class TreeModel:
    """A boosted tree ensemble and its ordered input column names."""

    inputs: tuple[str, ...]
    base_score: float
    nodes: pa.Table

    def deploy(
        self, rows: DataFrame, leading: Sequence[str] = ()
    ) -> tuple[Broadcast[Forest], Column]:
        """Broadcast the forest and return it with the feature array column for `rows`.

        The array starts with the `leading` features, even if no tree uses them. Tasks read it with `feature_matrix`.
        """
        check_signature(rows, self.inputs)
        forest = Forest.from_nodes(self.base_score, self.nodes, leading)
        features = array(
            *(
                feature_value(name, rows.columns if name in leading else self.inputs)
                for name in forest.features
            )
        )
        ship_package(rows.sparkSession)
        return rows.sparkSession.sparkContext.broadcast(forest), features.cast(
            "array<double>"
        )

    def prediction(self, rows: DataFrame) -> Column:
        """Return the prediction column for `rows`. It is never null, even when input values are missing."""
        broadcast_forest, features = self.deploy(rows)

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            return pa.array(broadcast_forest.value.predict(feature_matrix(batch)))

        return predict(features)

    def batch_predictor(self, rows: DataFrame) -> BatchPredictor:
        """Return a function that scores pandas batches of model inputs on the executors."""
        broadcast_forest, _ = self.deploy(rows)
        sources = [
            get_feature_source(feature, self.inputs)
            for feature in broadcast_forest.value.features
        ]

        def predict(inputs: pd.DataFrame) -> np.ndarray:
            features = [
                inputs[name] if value is None else inputs[name] == value
                for name, value in sources
            ]
            return broadcast_forest.value.predict(
                np.array(features, float).reshape(len(sources), len(inputs))
            )

        return predict


Model = CustomModel | TreeModel


@dataclass(frozen=True)
class FittedModel(TreeModel):
    """A model trained by this package. `importance` is each input's share of the total error reduction."""

    contract: FeatureContract
    categories: Mapping[str, Sequence[str]]
    recipe: Recipe
    fit_rows: int
    importance: Mapping[str, float]
    input_example: Sequence[Mapping[str, object]]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory as plain JSON and Parquet."""
        nodes_buffer = pa.BufferOutputStream()
        pq.write_table(self.nodes, nodes_buffer)
        SharedPath(spark, f"{model_dir}/nodes.parquet").write_bytes(
            nodes_buffer.getvalue().to_pybytes()
        )
        SharedPath(spark, f"{model_dir}/model.json").write_json(
            {
                "signature": self.contract.signature(),
                "feature_contract": self.contract.to_dict(),
                "categories": self.categories,
                "recipe": asdict(self.recipe),
                "base_score": self.base_score,
                "fit_rows": self.fit_rows,
                "importance": self.importance,
                "input_example": self.input_example,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FittedModel:
        """Load a model using only the files in `model_dir`. Raise if it cannot score its own input example."""
        metadata = SharedPath(spark, f"{model_dir}/model.json").read_json()
        nodes_file = pq.ParquetFile(
            pa.BufferReader(
                SharedPath(spark, f"{model_dir}/nodes.parquet").read_bytes()
            )
        )
        signature = metadata["signature"]["inputs"]
        model = cls(
            inputs=tuple(column["name"] for column in signature),
            base_score=metadata["base_score"],
            nodes=nodes_file.read(use_threads=False),
            contract=FeatureContract.from_dict(metadata["feature_contract"]),
            categories=metadata["categories"],
            recipe=Recipe(**metadata["recipe"]),
            fit_rows=metadata["fit_rows"],
            importance=metadata["importance"],
            input_example=metadata["input_example"],
        )
        schema = ", ".join(
            f"`{column['name']}` {column['type']}" for column in signature
        )
        example_df = create_small_df(spark, model.input_example, schema)
        predictions = np.array(
            example_df.select(model.prediction(example_df)).collect(), float
        )
        if not len(predictions) or not np.isfinite(predictions).all():
            raise RuntimeError(
                f"The model in {model_dir} cannot predict its own input example."
            )
        return model


def check_signature(rows: DataFrame, inputs: Sequence[str]) -> None:
    """Raise if the signature has no inputs or `rows` is missing any input column."""
    if not inputs:
        raise ValueError("The model's signature names no inputs.")
    require_columns(rows, inputs, "the model's signature")


def feature_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a batch of feature arrays to the (features, rows) matrix that `Forest` expects. Nulls become NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1)).T.copy()
