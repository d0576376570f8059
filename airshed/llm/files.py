"""Task-side I/O for custom file formats, using Arrow file systems.

Each task attempt writes uniquely named files and reports them as manifest rows, and Spark commits
the rows of only one attempt. Readers use the manifest, so they never see orphaned files from lost
executors or speculative tasks.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from airshed.storage.lake import HadoopPath
from airshed.storage.tables import load_table, write_table

_MANIFEST = "manifest"


@dataclass(frozen=True)
class TaskFolder:
    """A folder accessible to every executor, identified by an Arrow-compatible URI."""

    uri: str

    def create(self, suffix: str, prefix: str = "") -> tuple[str, pa.NativeFile]:
        """Create a uniquely named file and return its name and output stream."""
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        if filesystem.type_name in ("local", "hdfs"):
            filesystem.create_dir(folder)
        name = prefix + uuid.uuid4().hex + suffix
        return name, filesystem.open_output_stream(
            f"{folder}/{name}", None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the folder for random-access reads."""
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{folder}/{name}")


def commit_manifest(manifest: DataFrame, folder: HadoopPath) -> DataFrame:
    """Write the folder's manifest, which triggers the tasks that write the files it lists."""
    return write_table(manifest, folder / _MANIFEST).rows


def read_manifest(folder: HadoopPath) -> DataFrame:
    """Read the folder's manifest, which has one row per committed file."""
    return load_table(folder / _MANIFEST).rows


def repartition_by_file(manifest: DataFrame, folder: HadoopPath) -> DataFrame:
    """Repartition manifest rows by file, as their small size makes Spark underestimate the work."""
    return manifest.repartitionByRange(
        max(1, load_table(folder / _MANIFEST).n_rows), "file"
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
