"""Path utilities for any file system that Spark supports, and the data lake layout."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from airshed.session import get_shared_folder

_parent_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def timestamp() -> str:
    """Return the current UTC time in the ISO 8601 format used by reports and run records."""
    return datetime.now(UTC).isoformat(timespec="microseconds")


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory accessed through the session's Hadoop file systems."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> HadoopPath:
        """Return a unique scratch path in the shared directory, under any active ``whole_job``."""
        parent = _parent_folder.get() or f"{get_shared_folder(spark)}/airshed"
        return cls(spark, f"{parent}/{label}-{new_run_id()}")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def with_suffix(self, suffix: str) -> HadoopPath:
        """Return this path with ``suffix`` appended."""
        return HadoopPath(self.spark, self.path + suffix)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return HadoopPath(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return (
            self._file_system()
            .makeQualified(self._hadoop_path())
            .toUri()
            .toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path, which may be a glob pattern, matches anything."""
        return len(self._matches()) > 0

    def glob(self, pattern: str) -> list[HadoopPath]:
        """Return the sorted paths under this directory that match a glob pattern."""
        return [self._located(status) for status in (self / pattern)._matches()]

    def last(self, pattern: str) -> HadoopPath | None:
        """Return the last ``glob`` match, if any, avoiding the cost of converting every match."""
        matches = (self / pattern)._matches()
        return self._located(matches[-1]) if len(matches) else None

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [match.name for match in self.glob(pattern)]

    def size(self) -> int:
        """Return the size in bytes of this file or directory tree."""
        return self._file_system().getContentSummary(self._hadoop_path()).getLength()

    def matched_size(self) -> int:
        """Return the total size in bytes of everything matching this path or glob pattern."""
        return sum(self._located(status).size() for status in self._matches())

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._file_system().open(self._hadoop_path())) as source:
            return json.loads(bytes(source.readAllBytes()))

    def write_json(self, content: Mapping[str, Any]) -> None:
        """Write or overwrite a small JSON file without escaping non-ASCII text."""
        text = json.dumps(content, ensure_ascii=False, indent=2, default=str)
        with closing(self._file_system().create(self._hadoop_path(), True)) as target:
            target.write(f"{text}\n".encode())

    def create_json(self, content: Mapping[str, Any]) -> None:
        """Create a small JSON file via a temp file and rename, so partial writes stay hidden."""
        temp_path = self.parent / f".{uuid.uuid4().hex}"
        temp_path.write_json(content)
        if not self._file_system().rename(
            temp_path._hadoop_path(), self._hadoop_path()
        ):
            raise OSError(f"could not create {self.path}")

    def write_joined(self, parts: Iterable[HadoopPath]) -> None:
        """Overwrite this file with the concatenated ``parts``, streamed through a small buffer."""
        with closing(self._file_system().create(self._hadoop_path(), True)) as target:
            for part in parts:
                with closing(part._file_system().open(part._hadoop_path())) as source:
                    source.transferTo(target)

    def _matches(self) -> Sequence[Any]:
        """Return the ``FileStatus`` of each match for this path, already sorted by Hadoop."""
        return self._file_system().globStatus(self._hadoop_path()) or []

    def _located(self, status: Any) -> HadoopPath:
        return HadoopPath(self.spark, status.getPath().toString())

    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self) -> Any:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder:
    """A uniquely named scratch directory. An instance deletes only the directory it created."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.location = HadoopPath.scratch(spark, label)
        self.location._file_system().mkdirs(self.location._hadoop_path())

    def remove(self) -> None:
        """Delete the directory recursively."""
        self.location._file_system().delete(self.location._hadoop_path(), True)


@contextmanager
def whole_job(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch paths allocated inside the ``with`` block when it exits.

    This includes the tables backing returned DataFrames, so write results elsewhere before then.
    """
    job_dir = ScratchFolder(spark, "job")
    token = _parent_folder.set(job_dir.location.path)
    try:
        yield
    finally:
        _parent_folder.reset(token)
        job_dir.remove()


class Lake:
    """The directory layout of the data lake shared by all jobs.

    ``bronze``     raw files and raw rows, by feed and landing date
    ``silver``     cleaned tables with features
    ``gold``       aggregates, models and their run records
    ``quality``    results of the data quality expectations
    ``dashboard``  the documents that the dashboard reads
    ``live``       tables maintained by streaming and incremental jobs, with their checkpoints
    ``runs``       reports of end-to-end runs
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, str(root))
        self.bronze = self.root / "bronze"
        self.silver = self.root / "silver"
        self.gold = self.root / "gold"
        self.quality = self.root / "quality"
        self.dashboard = self.root / "dashboard"
        self.live = self.root / "live"
        self.runs = self.root / "runs"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the session's shared directory."""
        return cls(spark, HadoopPath.scratch(spark, "lake").path)
