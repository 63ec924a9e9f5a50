from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from moundworks import cluster
from moundworks.llm import hot_keys


@pytest.fixture(scope="session")
def vocabularies() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabulary files.")


@pytest.fixture
def small_lanes(monkeypatch: pytest.MonkeyPatch) -> None:
    """Shrink the salt buckets so that any key with more than two rows is treated as hot."""
    monkeypatch.setattr(hot_keys, "LANES_PER_PARTITION", 10**6)
    monkeypatch.setattr(hot_keys, "LEAST_ROWS_PER_LANE", 2)


@pytest.fixture
def shuffled_joins(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins and AQE so that the operators must handle skew themselves."""
    monkeypatch.setattr(cluster, "BROADCAST_LIMIT_BYTES", -1)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with cluster.with_defaults(spark, spark_conf):
        yield
