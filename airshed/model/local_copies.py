"""Executor-local disk cache of training partitions, which tasks read through memory mapping.

Spark sends a cached partition to Python in full for every job, although most tree levels need few
of its rows. A memory-mapped file is paged in on demand. Files are written atomically and are
immutable, so tasks are safe to retry; reading a file before it is written or after it is deleted
raises ``FileNotFoundError``.
"""

from __future__ import annotations

import os
import shutil
import sys
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def place(run: str, partition: int, name: str) -> Path:
    """Return the local path of a cache file for the given training run and partition."""
    cache_dirs = _folders(run)
    return cache_dirs[partition % len(cache_dirs)] / f"{partition}-{name}.arrow"


def write(path: Path, blocks: Iterable[Sequence[np.ndarray]]) -> None:
    """Atomically write columnar blocks as an Arrow IPC stream, one block at a time."""
    batches = (
        pa.record_batch({str(i): col for i, col in enumerate(block)})
        for block in blocks
    )
    batch = next(batches, None)
    schema = pa.schema([]) if batch is None else batch.schema
    path.parent.mkdir(exist_ok=True)
    temp_path = path.with_suffix(f".{uuid.uuid4().hex}")
    with pa.OSFile(str(temp_path), "wb") as file, pa.ipc.new_stream(
        file, schema
    ) as writer:
        while batch is not None:
            writer.write_batch(batch)
            batch = next(batches, None)
    temp_path.replace(path)


def read(path: Path) -> list[list[np.ndarray]]:
    """Return the cached blocks as zero-copy views of the memory-mapped file."""
    with pa.memory_map(str(path)) as file:
        return [
            [column.to_numpy() for column in batch]
            for batch in pa.ipc.open_stream(file)
        ]


def remove(run: str) -> None:
    """Delete a run's cache files on this executor. Spark also deletes them on executor shutdown."""
    for cache_dir in _folders(run):
        shutil.rmtree(cache_dir, ignore_errors=True)


def _folders(run: str) -> list[Path]:
    return [
        Path(root, f"boosting-{run}")
        for root in os.environ["SPARK_LOCAL_DIRS"].split(",")
    ]
