"""Histogram-based gradient-boosted regression trees, aggregated by Spark over blocks of rows.

The algorithm matches MLlib's ``GBTRegressor`` with squared error: there is no row subsampling, and
every bin boundary is a split candidate. MLlib iterates over one object per row for each tree level.
Here rows are stored in columnar blocks at one byte per feature, and tasks aggregate whole blocks
with numpy. Tasks return only histograms, whose size is independent of the row count.
"""

from __future__ import annotations

import gc
import math
import sys
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.model import local_copies

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A columnar batch of rows: one array of bin indices per feature, followed by the labels.
Block = Sequence[np.ndarray]

# A partition's blocks, each paired with the current predictions for its rows.
PredictedBlocks = Iterable[tuple[Block, np.ndarray]]

# Node ID -> (feature, last bin of the left child). The root is 1; n has children 2n and 2n + 1.
Splits = dict[int, tuple[int, int]]

# A tree's splits and the weighted value that each leaf adds to a prediction.
TreeUpdate = tuple[Splits, dict[int, float]]

BLOCK_ROWS = 1 << 17

# Histogram subtraction derives the larger child's histogram as parent minus sibling. Below this
# row count it saves no time and only loses precision.
_MIN_ROWS_FOR_SUBTRACTION = 20_000

# Sized so that a slice's gradients stay in the CPU cache while all features are aggregated.
_SLICE_ROWS = 1 << 14

# Smaller results stay in the task's output buffer. Until a task sends data, TCP delays the end of
# its input by 40 ms, which is longer than most tree levels take.
_MIN_RESULT_BYTES = 1 << 16

_TREES_PER_CHECKPOINT = 25
_MAX_WALKED_OBJECTS = 10_000


class Tree:
    """A regression tree: ``splits``, ``gains`` and each node's count, sum and sum of squares."""

    def __init__(self, weight: float) -> None:
        self.weight = weight
        self.splits: Splits = {}
        self.gains: dict[int, float] = {}
        self.moments: dict[int, np.ndarray] = {}

    def mean(self, node: int) -> float:
        """Return the tree's unweighted prediction for the rows in a node."""
        count, total, _ = self.moments[node]
        return float(total / count)

    def move(self) -> TreeUpdate:
        """Return the splits and weighted leaf values that tasks need to update predictions."""
        leaves = self.moments.keys() - self.splits.keys()
        return self.splits, {leaf: self.mean(leaf) * self.weight for leaf in leaves}


def variance(moments: np.ndarray) -> np.ndarray:
    """Compute the population variance from a count, sum and sum of squares."""
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Return up to ``bins - 1`` midpoints between each feature's values, which must be quantised."""
    edges = []
    for distinct_values in df.agg(*map(F.collect_set, features)).first():
        values = np.unique(distinct_values)
        midpoints = (values[:-1] + values[1:]) / 2
        positions = np.linspace(0, len(midpoints) - 1, min(len(midpoints), bins - 1))
        edges.append(midpoints[positions.round().astype(int)])
    return edges


def train_boosted_trees(
    train_df: DataFrame,
    edges: Sequence[np.ndarray],
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Train trees whose weighted sum predicts the label, the last column of ``train_df``.

    The first tree fits the label with weight 1. Each later tree fits the negative gradient of the
    squared error (twice the residual) and is weighted by ``learning_rate``.
    """
    dataset = _TrainingRows(train_df, edges)
    try:
        trees = [_grow_tree(dataset, depth, slope=1.0, weight=1.0)]
        while len(trees) < n_trees:
            dataset.advance(trees[-1])
            trees.append(_grow_tree(dataset, depth, slope=2.0, weight=learning_rate))
    finally:
        dataset.release()
    return trees


def removed_errors(trees: Sequence[Tree]) -> list[float]:
    """Return the reduction in training MSE for each tree from ``train_boosted_trees``.

    The first tree's baseline is the label variance. In later trees, a leaf's mean residual is half
    its unweighted prediction.
    """
    reductions = []
    for index, tree in enumerate(trees):
        _, leaf_values = tree.move()
        fractions = (
            np.array([tree.moments[leaf][0] for leaf in leaf_values])
            / tree.moments[1][0]
        )
        if index:
            leaf_gains = [
                value * (tree.mean(leaf) - value) for leaf, value in leaf_values.items()
            ]
        else:
            leaf_gains = [(value - tree.mean(1)) ** 2 for value in leaf_values.values()]
        reductions.append(float(fractions @ leaf_gains))
    return reductions


class _TrainingRows:
    """Training blocks and predictions, checkpointed in ``_saved`` and kept current in local caches.

    Jobs run over ``_copied``, whose partitions are empty and only provide data locality. Each is
    cached on the executor that holds its blocks on local disk, so Spark schedules its tasks there.
    """

    def __init__(self, train_df: DataFrame, edges: Sequence[np.ndarray]) -> None:
        self.widths = [len(feature_edges) + 1 for feature_edges in edges]
        self._run = uuid.uuid4().hex
        self._n_trees = 0
        self._root_counts = None
        self._outdated: list[RDD] = []
        packed_df = train_df.mapInArrow(
            partial(_pack_blocks, edges), "bins binary, labels binary"
        )
        self._save(packed_df.rdd.map(partial(_unpack_block, _bin_dtype(edges))))
        self._merges = max(1, math.ceil(math.log(self._saved.getNumPartitions(), 64)))

    def advance(self, tree: Tree) -> None:
        """Queue a tree's prediction update for the next job, checkpointing periodically."""
        self._moves = [*self._moves, tree.move()]
        self._n_trees += 1
        if self._n_trees % _TREES_PER_CHECKPOINT == 0:
            self._outdated += [self._saved, self._copied]
            self._save(self._restored())

    def histograms(self, splits: Splits, nodes: list[int], slope: float) -> np.ndarray:
        """Aggregate ``_compute_histograms`` over all partitions.

        A task misses the local cache if its executor was lost or Spark scheduled it on another one.
        Those partitions are recomputed from the checkpoint.
        """
        # The root holds the same rows in every tree, so its counts are computed only once.
        counting = bool(splits) or self._root_counts is None
        sum_bins = partial(
            _compute_histograms, splits, nodes, self.widths, slope, counting
        )
        read = partial(_read_cached_blocks, self._run, self._n_trees, self._moves[-1:])
        results_rdd = self._copied.mapPartitionsWithIndex(
            partial(_compute_partition_histograms, read, sum_bins)
        )
        if self._merges > 1:
            total, cache_misses = results_rdd.treeReduce(_merge_results, self._merges)
        else:
            total, cache_misses = reduce(_merge_results, results_rdd.collect(), (0, []))
        if cache_misses:
            recomputed = results_rdd.context.runJob(
                self._restored(), lambda blocks: [sum_bins(blocks)], cache_misses
            )
            total = sum(recomputed, total)
        while self._outdated:
            self._outdated.pop().unpersist()
        if not counting:
            total[0, 0] = self._root_counts
        elif not splits:
            self._root_counts = total[0, 0]
        return total

    def release(self) -> None:
        """Unpersist the RDDs and delete the executor-local cache files."""
        for rdd in (*self._outdated, self._saved, self._copied):
            rdd.unpersist()
        sc = self._saved.context
        sc.parallelize([self._run] * sc.defaultParallelism).foreach(local_copies.remove)

    def _save(self, blocks: RDD) -> None:
        blocks.persist(StorageLevel.DISK_ONLY).checkpoint()
        cache_partition = partial(_cache_blocks, self._run, self._n_trees)
        self._saved, self._copied = (
            blocks,
            blocks.mapPartitionsWithIndex(cache_partition).cache(),
        )
        self._moves: list[TreeUpdate] = []

    def _restored(self) -> RDD:
        restore = partial(
            _read_or_restore_blocks, self._run, self._n_trees, self._moves
        )
        return self._saved.mapPartitionsWithIndex(restore)


def _grow_tree(dataset: _TrainingRows, depth: int, slope: float, weight: float) -> Tree:
    """Fit one tree to ``slope`` times the residuals, running one Spark job per level."""
    tree, scan_nodes, derived_nodes, histograms, widths = (
        Tree(weight),
        [1],
        [],
        {},
        dataset.widths,
    )
    for _ in range(max(depth, 1)):
        parents = histograms
        histograms = dict(
            zip(scan_nodes, dataset.histograms(tree.splits, scan_nodes, slope))
        )
        histograms |= {
            node: parents[node // 2] - histograms[node ^ 1] for node in derived_nodes
        }
        scan_nodes, derived_nodes = [], []
        for node, histogram in sorted(histograms.items()):
            tree.moments.setdefault(node, histogram[:, : widths[0]].sum(axis=1))
            children = _split_node(tree, node, histogram, widths) if depth else []
            impure = [
                n
                for n in children
                if abs(variance(tree.moments[n])) >= np.finfo(float).eps
            ]
            impure.sort(key=lambda child: tree.moments[child][0])
            if (
                len(impure) == 2
                and tree.moments[impure[1]][0] >= _MIN_ROWS_FOR_SUBTRACTION
            ):
                derived_nodes.append(impure.pop())
            scan_nodes += impure
        if not scan_nodes:
            break
    return tree


def _split_node(
    tree: Tree, node: int, histogram: np.ndarray, widths: Sequence[int]
) -> list[int]:
    """Apply the split with the largest positive variance reduction, if any; return the children."""
    offsets = np.cumsum([0, *widths])
    cumsums = [
        histogram[:, start:end].cumsum(axis=1)
        for start, end in zip(offsets, offsets[1:])
    ]
    left = np.hstack(cumsums)
    right = left[:, offsets[1:] - 1].repeat(widths, axis=1) - left
    parent = tree.moments[node]
    with np.errstate(all="ignore"):
        left_impurity, right_impurity = (
            side[0] / parent[0] * variance(side) for side in (left, right)
        )
        gains = np.where(
            left[0] * right[0] > 0, variance(parent) - left_impurity - right_impurity, 0
        )
    best = gains.argmax()
    if gains[best] <= 0:
        return []
    feature = int(np.searchsorted(offsets, best, "right")) - 1
    tree.splits[node] = feature, int(best - offsets[feature])
    tree.gains[node] = float(gains[best])
    tree.moments |= {
        2 * node: left[:, best].copy(),
        2 * node + 1: right[:, best].copy(),
    }
    return [2 * node, 2 * node + 1]


def _bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _pack_blocks(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        *features, labels = (
            column.to_numpy() for column in pa.Table.from_batches(buffer)
        )
        bins = np.array(list(map(np.searchsorted, edges, features)), _bin_dtype(edges))
        return pa.record_batch({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= BLOCK_ROWS:
            yield encode_block(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield encode_block(buffer)


def _unpack_block(
    bin_type: np.dtype, row: tuple[bytes, bytes]
) -> tuple[Block, np.ndarray]:
    labels = np.frombuffer(row[1])
    bins = np.frombuffer(row[0], bin_type).reshape(-1, len(labels))
    return [*bins, labels], np.zeros(len(labels))


def _cache_blocks(
    run: str, n_trees: int, partition: int, saved: PredictedBlocks
) -> list:
    """Cache checkpointed blocks and their predictions after ``n_trees`` on this executor's disk."""
    saved, cache_path = list(saved), partial(local_copies.place, run, partition)
    if not cache_path("blocks").exists():
        local_copies.write(cache_path("blocks"), (block for block, _ in saved))
    if not cache_path(f"after{n_trees}").exists():
        local_copies.write(
            cache_path(f"after{n_trees}"), ([preds] for _, preds in saved)
        )
    return []


def _read_cached_blocks(
    run: str, n_trees: int, last_moves: Sequence[TreeUpdate], partition: int
) -> PredictedBlocks:
    """Read cached blocks and predictions after ``n_trees``, applying ``last_moves`` if needed."""
    cache_path = partial(local_copies.place, run, partition)
    blocks = local_copies.read(cache_path("blocks"))
    previous_path = cache_path(f"after{n_trees - len(last_moves)}")
    current_path = cache_path(f"after{n_trees}")
    if not current_path.exists():
        stale = zip(blocks, local_copies.read(previous_path))
        local_copies.write(
            current_path,
            ([_advance(last_moves, block, *preds)] for block, preds in stale),
        )
        previous_path.unlink(missing_ok=True)
    return [
        (block, *preds) for block, preds in zip(blocks, local_copies.read(current_path))
    ]


def _read_or_restore_blocks(
    run: str,
    n_trees: int,
    moves: Sequence[TreeUpdate],
    partition: int,
    saved: PredictedBlocks,
) -> PredictedBlocks:
    """Read cached blocks; on a cache miss, restore the checkpoint and replay ``moves``."""
    saved = list(saved)
    try:
        return _read_cached_blocks(run, n_trees, moves[-1:], partition)
    except FileNotFoundError:
        _cache_blocks(run, n_trees - len(moves), partition, saved)
        return _read_cached_blocks(run, n_trees, moves, partition)


def _compute_partition_histograms(
    read: Callable, sum_bins: Callable, partition: int, nothing: Iterable
) -> Iterator:
    """Yield a partition's histograms, or its index on a cache miss.

    Histograms are padded to ``_MIN_RESULT_BYTES``; ``_merge_results`` drops the padding.
    """
    # Workers run garbage collection after each task. Traversing the imported modules takes longer
    # than the task itself, so freeze them. Calling ``gc.get_freeze_count`` would traverse them too.
    if len(gc.get_objects()) > _MAX_WALKED_OBJECTS:
        gc.freeze()
    try:
        histograms = sum_bins(read(partition))
    except FileNotFoundError:
        yield 0, [partition], b""
    else:
        yield histograms, [], bytes(max(0, _MIN_RESULT_BYTES - histograms.nbytes))
    # Drain the empty iterator: Spark only reuses workers that have fully consumed their input.
    yield from nothing


def _merge_results(one: tuple, other: tuple) -> tuple:
    total = one[0]
    total += other[0]
    return total, one[1] + other[1]


def _assign_rows_to_nodes(
    block: Block, splits: Splits, nodes: Collection[int]
) -> np.ndarray:
    """Return the 1-based position of each row's leaf in ``nodes``, or 0 if it is not listed."""
    slot_type = np.min_scalar_type(len(nodes)).type
    positions = {node: position for position, node in enumerate(nodes, start=1)}
    slots = {1: slot_type(positions.get(1, 0))}
    # Traverse in post-order, one subtree at a time, to keep few arrays in memory at once.
    for node in sorted(splits, key=bin, reverse=True):
        feature, last_bin = splits[node]
        left, right = (
            slots.pop(n, slot_type(positions.get(n, 0)))
            for n in (2 * node, 2 * node + 1)
        )
        # Branchless equivalent of ``np.where``.
        selected = (
            (block[feature] <= last_bin).view(np.uint8).astype(slot_type, copy=False)
        )
        left ^= right
        selected *= left
        selected ^= right
        slots[node] = selected
    return np.broadcast_to(slots[1], len(block[-1]))


def _advance(
    moves: Sequence[TreeUpdate], block: Block, preds: np.ndarray
) -> np.ndarray:
    preds = preds.copy()
    for splits, leaf_values in moves:
        slot_values = np.array([0.0, *leaf_values.values()])
        slots = _assign_rows_to_nodes(block, splits, leaf_values)
        for row_slice in _iter_row_slices(len(slots)):
            preds[row_slice] += slot_values.take(slots[row_slice])
    return preds


def _compute_histograms(
    splits: Splits,
    nodes: list[int],
    widths: Sequence[int],
    slope: float,
    counting: bool,
    blocks: PredictedBlocks,
) -> np.ndarray:
    """Compute gradient count (if ``counting``), sum and sum of squares per node and feature bin."""
    max_bins = max(widths)
    counts = np.zeros((len(widths), len(nodes) * max_bins), np.int64)
    # Pack each gradient and its square into a complex number to accumulate both in one pass.
    sums, block_sums = np.zeros((2, *counts.shape), complex)
    powers_buffer = np.empty(_SLICE_ROWS, complex)
    index_buffer = np.empty(_SLICE_ROWS, np.intp)
    for block, preds in blocks:
        block_sums.fill(0)
        for (*bins, labels, batch_preds), offsets in _iter_node_batches(
            [*block, preds], splits, nodes, max_bins
        ):
            gradient = labels - batch_preds
            gradient *= slope
            powers = powers_buffer[: len(labels)]
            indices = index_buffer[: len(labels)]
            powers.real, powers.imag = gradient, gradient * gradient
            for feature, column in enumerate(bins):
                indices[:] = column + offsets if len(nodes) > 1 else column
                if counting:
                    np.add.at(counts[feature], indices, 1)
                np.add.at(block_sums[feature], indices, powers)
        sums += block_sums
    moments = np.empty((len(nodes), 3, sum(widths)))
    for moment, table in enumerate((counts, sums.real, sums.imag)):
        trimmed = [
            values.reshape(-1, max_bins)[:, :width]
            for values, width in zip(table, widths)
        ]
        np.concatenate(trimmed, axis=1, out=moments[:, moment])
    return moments


def _iter_node_batches(
    block: Block, splits: Splits, nodes: list[int], max_bins: int
) -> Iterator[tuple]:
    """Yield batches of the rows in ``nodes``, with the histogram offset of each row's node."""
    if not splits:
        for row_slice in _iter_row_slices(len(block[-1])):
            yield [column[row_slice] for column in block], 0
        return
    slots = _assign_rows_to_nodes(block, splits, nodes)
    row_indices = np.flatnonzero(slots > 0)
    offset_type = np.min_scalar_type(len(nodes) * max_bins)
    for row_slice in _iter_row_slices(len(row_indices)):
        *columns, batch_slots = (
            column.take(row_indices[row_slice], mode="wrap")
            for column in (*block, slots)
        )
        yield columns, (batch_slots - 1).astype(offset_type) * max_bins


def _iter_row_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _SLICE_ROWS) for start in range(0, n_rows, _SLICE_ROWS)
    )
