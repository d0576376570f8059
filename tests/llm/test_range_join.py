"""Test the pivot-based similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from airshed.llm import queries
from airshed.llm.grouping import LookupTable
from airshed.llm.range_join import group_similar_embeddings
from tests.helpers import assert_same_table, make_df
from tests.llm.corpus import run_sql, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(("cell_vectors", "block_vectors"), [(6, 1000), (40, 16)])
def test_links_and_components_match_brute_force(spark, cell_vectors, block_vectors):
    rng = np.random.default_rng(3)
    scattered_vectors = rng.normal(size=(400, 4)) * rng.lognormal(0, 9, (400, 1))
    dense_cluster = rng.normal(size=32) + rng.normal(0, 0.13, (90, 32))
    vectors = [
        *scattered_vectors.tolist(),
        *dense_cluster.tolist(),
        *[dense_cluster[0].tolist()] * 20,
    ]
    vectors += [None, [], [0.0] * 4, [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    rows = [
        (7 * n % 1009, vector, [0, 0, 0, 1, None][n % 5])
        for n, vector in enumerate(vectors)
    ]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, rows)

    expected = run_sql(
        queries.get_reference_sql("embedding_near_duplicates"),
        embeddings=embeddings_df.toArrow(),
    )
    assert sum(expected["n_links"].to_pylist()) > 500
    result_df = group_similar_embeddings(
        add_conflicting_columns(embeddings_df), 0.98, cell_vectors, block_vectors
    )
    assert_same_table(result_df, expected)


def test_threshold_is_inclusive_and_duplicate_rows_are_linked(spark):
    axis = [1, 0, 0, 0]
    at_threshold = [49, 9, 3, 3]
    below_threshold = [49, -9, -3, -3.01]
    rows = [
        (5, axis, 0),
        (5, axis, 0),
        (None, at_threshold, 0),
        (7, below_threshold, 0),
        (None, axis, 1),
    ]
    actual = group_similar_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, rows)).collect()
    expected = [(5, 2, 5, True)] * 2 + [
        (None, 2, 5, False),
        (7, 0, 7, True),
        (None, 0, None, True),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_matches_brute_force_when_lookups_exceed_broadcast_limit(spark, monkeypatch):
    vectors = np.random.default_rng(5).integers(-2, 3, (300, 3)).astype(float).tolist()
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, vector, n % 2) for n, vector in enumerate(vectors)],
    )
    expected = run_sql(
        queries.get_reference_sql("embedding_near_duplicates"),
        embeddings=embeddings_df.toArrow(),
    )
    monkeypatch.setattr(LookupTable, "store", partial(LookupTable.store, max_bytes=0))
    assert_same_table(group_similar_embeddings(embeddings_df, cell_vectors=8), expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        group_similar_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )
