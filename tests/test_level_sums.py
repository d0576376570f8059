"""Test that per-level tree histograms are exact, memory-efficient and flushed immediately."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from airshed.model import histograms
from airshed.session import get_shared_folder

WIDTHS = [12, 300, 7]


def generate_block(n_rows: int) -> list[np.ndarray]:
    """Generate one binned feature with long constant runs, two random features and labels."""
    rng = np.random.default_rng(1)
    sequential_bins = np.arange(n_rows) // 500 % WIDTHS[0]
    bins = [
        sequential_bins,
        *(rng.integers(n_bins, size=n_rows) for n_bins in WIDTHS[1:]),
    ]
    return [*np.array(bins, np.uint16), rng.normal(size=n_rows)]


def make_full_tree_splits(depth: int) -> histograms.Splits:
    return {n: ((n - 1) % 3, n * 101 % WIDTHS[(n - 1) % 3]) for n in range(1, 2**depth)}


def traverse_tree(block: histograms.Block, splits: histograms.Splits) -> np.ndarray:
    node_ids = np.ones(len(block[-1]), int)
    for node, (feature, split_bin) in sorted(splits.items()):
        node_ids = np.where(
            node_ids == node, 2 * node + (block[feature] > split_bin), node_ids
        )
    return node_ids


@pytest.mark.parametrize("depth", [0, 1, 2, 5, 9])
def test_histograms_exactly_match_row_order_sums(depth):
    block = generate_block(40_000)
    splits = make_full_tree_splits(depth)
    nodes = list(range(2**depth, 2 ** (depth + 1), 2))
    predictions = np.linspace(0, 1, 40_000)
    actual = histograms._compute_histograms(
        splits, nodes, WIDTHS, 2.0, True, [(block, predictions)]
    )

    node_ids = traverse_tree(block, splits)
    gradient = 2.0 * (block[-1] - predictions)
    for node, histogram in zip(nodes, actual, strict=True):
        node_mask = node_ids == node
        for power, sums in enumerate(histogram):
            weights = gradient[node_mask] ** power
            expected = [
                np.bincount(bins[node_mask], weights, n)
                for bins, n in zip(block, WIDTHS)
            ]
            assert np.array_equal(sums, np.concatenate(expected))


def test_adding_tree_copies_predictions_only_once():
    block = generate_block(histograms.BLOCK_ROWS)
    splits = make_full_tree_splits(6)
    leaf_values = {leaf: leaf / 4 for leaf in range(64, 128)}
    predictions = np.ones(len(block[-1]))
    tracemalloc.start()
    try:
        updated_predictions = histograms._advance(
            [(splits, leaf_values)], block, predictions
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        updated_predictions, predictions + traverse_tree(block, splits) / 4
    )
    assert peak_bytes < 2 * predictions.nbytes


def test_result_is_emitted_before_input_is_exhausted():
    exhausted = []

    def empty_partition():
        yield from ()
        exhausted.append(True)

    results = iter(
        histograms._compute_partition_histograms(
            np.ones, np.cumsum, 3, empty_partition()
        )
    )
    sums, cache_misses, *padding = next(results)
    assert not exhausted
    assert sums.tolist() == [1, 2, 3] and cache_misses == []
    assert sums.nbytes + sum(map(len, padding)) >= 65_536
    assert list(results) == [] and exhausted


def test_multi_stage_aggregation_produces_same_tree(spark):
    get_shared_folder(spark)
    edges = [np.arange(16) + 0.5]
    dfs = [
        spark.range(0, 650, 1, n).selectExpr("id % 17 * 1D AS a", "a * a")
        for n in (1, 65)
    ]
    (expected,), (actual,) = (
        histograms.train_boosted_trees(df, edges, 1, 2, 0.05) for df in dfs
    )
    assert actual.move() == expected.move()
    assert actual.moments[1][0] == 650
