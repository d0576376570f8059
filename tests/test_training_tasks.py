"""Tests that the training task count keeps every core busy until a job finishes."""

from __future__ import annotations

import pytest

from airshed.model import boosting


@pytest.mark.parametrize(
    ("n_rows", "tasks"),
    [
        (1, 1),
        (40_000, 3),
        (9_000_000, 12),
        (48_000_000, 12),
        (52_000_000, 24),
        (10**9, 252),
    ],
)
def test_task_count_is_multiple_of_cores_except_for_small_inputs(n_rows, tasks):
    assert boosting._choose_task_count(n_rows, cores=12) == tasks
