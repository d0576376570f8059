"""Test tree training from executor-local copies of the data, which may be lost at any time."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from airshed.model import histograms, local_copies
from airshed.session import get_shared_folder


@pytest.fixture(scope="module")
def grow(spark):
    get_shared_folder(spark)
    # The last of the four partitions is empty.
    df = spark.range(0, 4000, 1, 4).filter("id < 3000")
    train_df = df.selectExpr(
        "id % 17 * 1D AS a", "id % 301 * 1D AS b", "a * sqrt(b) + sin(id)"
    )
    edges = histograms.compute_bin_edges(train_df, ["a", "b"], 512)
    return lambda: histograms.train_boosted_trees(train_df, edges, 5, 2, 0.05)


def list_executor_files(spark, run_id: str) -> list[str]:
    get_local_path = local_copies.place

    def list_partition_files(partition: int) -> list[str]:
        run_dir = get_local_path(run_id, partition, "blocks").parent
        return [file.stem for file in run_dir.glob(f"{partition}-*")]

    return sorted(spark.sparkContext.range(4).flatMap(list_partition_files).collect())


@pytest.mark.parametrize("trees_per_checkpoint", [2, 25])
def test_trees_are_unchanged_after_losing_local_copy(spark, grow, trees_per_checkpoint):
    original_histograms = histograms._TrainingRows.histograms
    get_local_path = local_copies.place

    def compute_histograms_after_deletion(training_rows, *args):
        def delete_local_copy(run_id: str) -> None:
            for file in get_local_path(run_id, 1, "blocks").parent.glob("1-*"):
                file.unlink()

        spark.sparkContext.parallelize([training_rows._run], 1).foreach(
            delete_local_copy
        )
        return original_histograms(training_rows, *args)

    expected = grow()
    with (
        mock.patch.object(
            histograms._TrainingRows, "histograms", compute_histograms_after_deletion
        ),
        mock.patch.object(histograms, "_TREES_PER_CHECKPOINT", trees_per_checkpoint),
    ):
        actual = grow()
    for tree, expected_tree in zip(actual, expected, strict=True):
        assert tree.splits == expected_tree.splits and tree.moments[1][0] == 3000
        assert np.array([*tree.moments.values()]) == pytest.approx(
            np.array([*expected_tree.moments.values()]), rel=1e-9, abs=1e-6
        )


def test_training_reads_only_local_copies_and_cleans_them_up(spark, grow):
    original_release = histograms._TrainingRows.release
    files_by_run = {}

    def record_files_and_release(training_rows) -> None:
        files_by_run[training_rows._run] = list_executor_files(
            spark, training_rows._run
        )
        original_release(training_rows)

    restore_mock = mock.Mock(side_effect=AssertionError)
    with mock.patch.multiple(
        histograms._TrainingRows,
        release=record_files_and_release,
        _restored=restore_mock,
    ):
        grow()
    ((run_id, files),) = files_by_run.items()
    assert files == [f"{n}-{name}" for n in range(4) for name in ("after4", "blocks")]
    assert list_executor_files(spark, run_id) == []
