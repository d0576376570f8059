"""Read and write whole tables as Parquet or CSV, preserving their schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.storage.lake import HadoopPath, ScratchFolder, new_run_id

FORMATS = ("parquet", "csv")

# These options make a CSV round trip lossless, except that empty strings are read back as null.
_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
        # Values may contain line breaks, so files are not splittable and must stay small.
        "maxRecordsPerFile": 500_000,
        # As uncompressed CSV, a Silver table is about twenty times its Parquet size.
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    },
}

# Written last as a commit marker, so a partially written table is treated as missing.
_METADATA_FILE = "_table.json"


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist in either format."""


@dataclass(frozen=True)
class StoredTable:
    """A stored table's DataFrame, location, format and row count."""

    rows: DataFrame
    location: HadoopPath
    format: str
    n_rows: int


def write_table(
    df: DataFrame,
    table_path: HadoopPath,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StoredTable:
    """Overwrite the table at ``<table_path>.<fmt>``, counting the rows as they are written.

    An existing copy in the other format is marked as replaced once the write completes. CSV output
    is not partitioned, so each file contains all columns.
    """
    table_dir = table_path.with_suffix(f".{fmt}")
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("n_rows"))
    writer = observed_df.write.mode("overwrite").format(fmt).options(**_OPTIONS[fmt])
    if partition_by and fmt == "parquet":
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.save(table_dir.path)
    metadata = {"schema": df.schema.jsonValue(), **observation.get}
    (table_dir / _METADATA_FILE).write_json(metadata)
    for other_fmt in FORMATS:
        stale_metadata_path = table_path.with_suffix(f".{other_fmt}") / _METADATA_FILE
        if other_fmt != fmt and stale_metadata_path.exists():
            stale_metadata_path.write_json({"replaced_by": table_dir.name})
    return _open_table(table_dir, fmt, metadata)


def find_table(table_path: HadoopPath, fmt: str = "parquet") -> StoredTable | None:
    """Return the current table, trying ``fmt`` before the other format, or None if missing."""
    for candidate_fmt in sorted(FORMATS, key=lambda name: name != fmt):
        table_dir = table_path.with_suffix(f".{candidate_fmt}")
        metadata_path = table_dir / _METADATA_FILE
        if metadata_path.exists() and "schema" in (
            metadata := metadata_path.read_json()
        ):
            return _open_table(table_dir, candidate_fmt, metadata)
    return None


def load_table(table_path: HadoopPath, fmt: str = "parquet") -> StoredTable:
    """Like ``find_table``, but raise ``MissingTableError`` if the table does not exist."""
    table = find_table(table_path, fmt)
    if table is None:
        raise MissingTableError(
            f"{table_path.path} exists neither as Parquet nor as CSV"
        )
    return table


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so results need not recompute it.

    Use a ``Workspace`` instead for tables that are needed only while a job runs.
    """
    return write_table(df, HadoopPath.scratch(df.sparkSession, label)).rows


class Workspace:
    """A job's intermediate tables in the shared directory, deleted when the ``with`` block ends."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = ScratchFolder(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def place(self) -> HadoopPath:
        """Return a new, unique path in the workspace."""
        return self._folder.location / new_run_id()

    def store(self, df: DataFrame) -> StoredTable:
        """Materialise ``df`` for reuse, as a table that survives executor loss."""
        return write_table(df, self.place())

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` with ``store`` and return the stored DataFrame."""
        return self.store(df).rows


def _open_table(table_dir: HadoopPath, fmt: str, metadata: dict) -> StoredTable:
    schema = StructType.fromJson(metadata["schema"])
    reader = table_dir.spark.read.schema(schema).format(fmt).options(**_OPTIONS[fmt])
    df = reader.load(table_dir.path).select(schema.names)
    return StoredTable(df, table_dir, fmt, metadata["n_rows"])
