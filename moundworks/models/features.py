"""Model inputs and the derived features that trees split on.

Numeric inputs are used as is. Categorical inputs are one-hot encoded into 0/1 features named
`<input>_<category>`, such as `stand_L`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from moundworks.schema import BASIC_INPUTS, HAND_INPUTS, NUMERIC_INPUTS, TARGET


@dataclass(frozen=True)
class FeatureContract:
    """The numeric and categorical inputs of a model, and the target that it predicts."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    target: str = TARGET

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    def signature(self) -> dict:
        """Return the model signature: ordered input names and types, and the output type."""
        types = {
            **dict.fromkeys(self.numeric, "double"),
            **dict.fromkeys(self.categorical, "string"),
        }
        return {
            "inputs": [{"name": name, "type": dtype} for name, dtype in types.items()],
            "output": "double",
        }

    def to_dict(self) -> dict:
        return {
            "numeric": self.numeric,
            "categorical": self.categorical,
            "ordered_inputs": self.inputs,
            "target": self.target,
        }

    @classmethod
    def from_dict(cls, data: dict) -> FeatureContract:
        return cls(tuple(data["numeric"]), tuple(data["categorical"]), data["target"])


BASIC_NUMERIC = FeatureContract(BASIC_INPUTS)
ALL_NUMERIC = FeatureContract(NUMERIC_INPUTS)
ENGINEERED = FeatureContract(NUMERIC_INPUTS, HAND_INPUTS)
FEATURE_SETS = {
    "basic": FeatureContract(BASIC_INPUTS, HAND_INPUTS),
    "engineered": ENGINEERED,
}


def indicator_name(column: str, category: str) -> str:
    return f"{column}_{category}"


def get_feature_source(feature: str, inputs: Sequence[str]) -> tuple[str, str | None]:
    """Return a feature's source column and its category, which is None unless the feature is an indicator."""
    if feature in inputs:
        return feature, None
    matching_inputs = [
        name for name in inputs if feature.startswith(indicator_name(name, ""))
    ]
    if not matching_inputs:
        raise ValueError(
            f"The model splits on {feature}, which its signature does not provide."
        )
    name = max(matching_inputs, key=len)
    return name, feature.removeprefix(indicator_name(name, ""))


def feature_value(feature: str, inputs: Sequence[str]) -> Column:
    """Return a feature as a double. Indicators are 0 for any other category, including null and unseen values."""
    name, category = get_feature_source(feature, inputs)
    return (col(name) if category is None else col(name).eqNullSafe(category)).try_cast(
        "double"
    )
