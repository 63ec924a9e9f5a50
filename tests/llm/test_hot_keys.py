from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from moundworks.llm.components import connected_components
from moundworks.llm.hot_keys import salted_join
from tests.llm.corpus import assert_runs_in_the_jvm, rows

pytestmark = pytest.mark.usefixtures("shuffled_joins")

ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0, a sixth have key 1, and some have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 3 == 0, 1).when(row_id % 7 > 0, row_id)
    return spark.range(ROWS).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    min_ids_df = (
        skewed.groupBy("key")
        .agg(F.min("id").alias("first"))
        .filter(col("first") < ROWS // 2)
    )
    salted_df = salted_join(skewed, min_ids_df, ["key"], how)
    assert_runs_in_the_jvm(salted_df)
    assert rows(salted_df) == rows(skewed.join(min_ids_df, "key", how))


@pytest.mark.usefixtures("small_lanes")
def test_salted_join_reduces_partition_skew(skewed):
    def get_max_partition_size(df):
        return max(rows(df.select(spark_partition_id())).values())

    key_counts_df = skewed.groupBy("key").count()
    assert get_max_partition_size(skewed.join(key_counts_df, "key")) >= ROWS / 2
    assert (
        get_max_partition_size(salted_join(skewed, key_counts_df, ["key"])) < ROWS / 5
    )


def test_default_salting_spreads_hot_key_across_most_partitions(skewed):
    joined_df = salted_join(skewed, skewed.groupBy("key").count(), ["key"]).select(
        "key", spark_partition_id()
    )
    key_partitions = rows(joined_df)
    assert 2 * len({partition for key, partition in key_partitions if key == 0}) > len(
        {partition for _, partition in key_partitions}
    )


def test_salted_join_rejects_join_types_that_duplicate_unmatched_rows(skewed):
    with pytest.raises(ValueError, match="inner and left"):
        salted_join(skewed, skewed, ["key"], "full")


def test_star_graph_with_salted_hub_forms_one_component(spark):
    edges_df = spark.range(200).select("id", lit(100).cast("long").alias("hub"))
    assert rows(connected_components(edges_df)) == {
        (node, 0): 1 for node in range(1, 200)
    }
