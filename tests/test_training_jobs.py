"""Tests for the training queries on a small dataset with easily learned labels."""

from __future__ import annotations

import numpy as np
import pytest
from moundworks.models.registry import Registry
from moundworks.queries.tables import read_pitch_history
from moundworks.sources.namespace import Namespace
from tests.rows import (
    NAN,
    column,
    make_history_df,
    make_pitch,
    random_pitches,
    collect_sorted_tuples,
)
from tests.trees import random_model

DEVELOPMENT_ROWS, TEST_ROWS = 1_502, 2_101


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    eligible_pitches = [
        *random_pitches(1_500, season=2024),
        *[make_pitch(season=2024)] * 2,
        *random_pitches(2_100, 1),
    ]
    eligible_pitches.append(make_pitch(stand="S"))
    excluded_pitches = [
        make_pitch(vaa=NAN),
        make_pitch(stand=None),
        make_pitch(season=2024, pitch_rv=None),
        make_pitch(pitch_type="CU"),
    ]
    make_history_df(spark, eligible_pitches + excluded_pitches).write.parquet(
        str(path / "pitch_history.parquet")
    )

    registry = Registry(Namespace.fresh(spark, "test"))
    registry.move_alias("champion", registry.register(random_model()))
    registry.versions().write.parquet(str(path / "model_versions.parquet"))
    registry.aliases().write.parquet(str(path / "model_aliases.parquet"))
    return str(path)


def rmse(rows):
    return np.sqrt(
        np.mean([(row.actual_run_value - row.predicted_run_value) ** 2 for row in rows])
    )


def test_registry_reassigns_aliases_and_keeps_latest_tag(namespace):
    registry = Registry(namespace)
    models = [random_model(seed=seed) for seed in (1, 2)]
    assert [registry.register(model) for model in models] == [1, 2]
    assert [registry.move_alias("champion", version) for version in (1, 2, 1)] == [
        None,
        1,
        2,
    ]
    for environment in ("dev", "prod"):
        registry.tag(1, {"environment": environment})
    assert collect_sorted_tuples(
        registry.listing(), "version_number", "environment", "aliases"
    ) == [
        (1, "prod", ["champion"]),
        (2, None, []),
    ]
    assert registry.resolve().model == models[0]
    with pytest.raises(LookupError):
        registry.move_alias("champion", 3)
    with pytest.raises(LookupError):
        registry.resolve("challenger")
