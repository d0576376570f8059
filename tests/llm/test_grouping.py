"""Test the scalable alternatives to window functions, broadcast joins and local graph traversal."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airshed.llm.components import connected_components, compute_spanning_forest
from airshed.llm.grouping import LookupTable, with_group_totals
from tests.helpers import assert_same_table, column, make_df
from tests.llm.corpus import find_connected_components


def test_group_totals_spread_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(9000).withColumn(
        "key", F.greatest(F.col("id") - 8000, F.lit(0))
    )
    result_df = with_group_totals(skewed_df, ["key"], "id", n=F.count("*"))
    assert_same_table(
        result_df,
        skewed_df.withColumn("n", F.count("*").over(Window.partitionBy("key"))),
    )
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("n").alias("n_rows")
    )
    assert max(column(partition_counts_df, "n_rows")) < 9000 / 3


@pytest.mark.parametrize(("max_bytes", "is_small"), [(1000, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, lake, max_bytes, is_small):
    lookup_df = make_df(spark, "key long, value string", [(1, "one"), (2, "two")])
    lookup = LookupTable.store(lookup_df, "key", lake.root, max_bytes)
    joined_df = lookup.onto(spark.range(4).withColumn("key", F.col("id") % 2), "id")
    assert (lookup.is_small, column(joined_df, "value", "id")) == (
        is_small,
        [None, "one", None, "one"],
    )


def test_components_resolve_to_min_node_for_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    chain = rng.sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(60, 99)],
        (50, 50),
        (51, 52),
        (52, 51),
    ]
    labels = find_connected_components(
        100, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    expected = {node: root for node, root in enumerate(labels) if node != root}
    assert (
        dict(connected_components(make_df(spark, "a long, b long", edges)).collect())
        == expected
    )
    assert dict(zip(*compute_spanning_forest(*np.array(edges).T))) == expected
