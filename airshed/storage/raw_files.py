"""Byte-for-byte copies and split reads of arbitrarily large files, run on the executors.

Spark has no sink for named files, its ``binaryFile`` source loads a whole file into one row, and
its CSV source applies one header to all files. Tasks therefore access the files through Arrow's
file systems (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.storage.lake import HadoopPath

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAFE_NAME_PATTERN = r"\A[^%._/\\:\p{Cntrl}][^/\\:\p{Cntrl}]*\z"
_MAX_NAME_BYTES = 200
_BUFFER_BYTES = 1 << 20
_MAX_CONCURRENT_WRITES = 8


def sanitize_name(name_col: str) -> Column:
    """Return a sender's file or directory name if it is path-safe, else ``%`` plus its hash."""
    is_safe = F.col(name_col).rlike(_SAFE_NAME_PATTERN) & (
        F.octet_length(name_col) <= _MAX_NAME_BYTES
    )
    return F.when(is_safe, F.col(name_col)).otherwise(
        F.concat(F.lit("%"), F.sha2(name_col, 256))
    )


def get_arrow_uri(root: HadoopPath) -> str:
    """Return the URI of ``root`` in the form that Arrow's file systems accept."""
    return _normalize_s3_scheme(root.uri())


def build_file_uri(root: HadoopPath, path_col: str) -> Column:
    """Build file URIs from a column of paths relative to ``root``."""
    encoded_path = F.replace(F.url_encode(path_col), F.lit("+"), F.lit("%20"))
    return F.concat(F.lit(f"{root.uri()}/"), encoded_path)


def _normalize_s3_scheme(uri: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", uri)


class _FileSystemCache:
    """Per-task cache of file system connections (one per store) and created directories."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}
        self._folders: set[str] = set()

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path, *_ = urlsplit(_normalize_s3_scheme(uri))
        store_uri = f"{scheme}://{authority}/"
        if store_uri not in self._stores:
            self._stores[store_uri] = fs.FileSystem.from_uri(store_uri)
        filesystem, base_path = self._stores[store_uri]
        return filesystem, base_path.rstrip("/") + unquote(path)

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.locate(uri)
        return filesystem.open_input_file(path)

    def store(self, root_uri: str, file: dict) -> tuple[int, str]:
        filesystem, root_dir = self.locate(root_uri)
        target_path = write_path = posixpath.join(root_dir, file["bronze_path"])
        if is_hierarchical := filesystem.type_name in ("local", "hdfs"):
            parent = posixpath.dirname(target_path)
            write_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
            if parent not in self._folders:
                filesystem.create_dir(parent)
                self._folders.add(parent)
        size = 0
        checksum = hashlib.md5(usedforsecurity=False)
        source = (
            self.open(file["uri"]) if "uri" in file else io.BytesIO(file["content"])
        )
        with source, filesystem.open_output_stream(
            write_path, compression=None
        ) as stream:
            while chunk := source.read(_BUFFER_BYTES):
                size += stream.write(chunk)
                checksum.update(chunk)
        if filesystem.type_name == "local":
            mtime = file["modified_at"].replace(tzinfo=UTC).timestamp()
            os.utime(write_path, (mtime, mtime))
        if is_hierarchical:
            filesystem.move(write_path, target_path)
        return size, checksum.hexdigest()

    def piece(self, uri: str, header_lines: int, start: int, end: int) -> bytes:
        with io.BufferedReader(self.open(uri)) as file:
            header = b"".join(file.readline() for _ in range(header_lines))
            if start > len(header):
                file.seek(start - 1)
                file.readline()
            if file.tell() >= end:
                return header
            return header + file.read(end - 1 - file.tell()) + file.readline()


def store_files(files_df: DataFrame, root: HadoopPath) -> DataFrame:
    """Lazily copy each row's ``content``, or the file at its ``uri``, to ``bronze_path``.

    Adds the ``size_bytes`` and ``md5`` of each written file. On file systems that expose partial
    writes, files are written under a temporary name and then renamed, so retried and speculative
    tasks are safe. The modification time is set to ``modified_at`` (as UTC) where supported.
    """
    root_uri = root.uri()
    source_col = "uri" if "uri" in files_df.columns else "content"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            for batch in batches:
                files = batch.select(
                    ["bronze_path", source_col, "modified_at"]
                ).to_pylist()
                sizes, checksums = zip(
                    *pool.map(lambda file: fs_cache.store(root_uri, file), files)
                )
                output_batch = batch.drop_columns(source_col).append_column(
                    "size_bytes", pa.array(sizes)
                )
                yield output_batch.append_column("md5", pa.array(checksums))

    passthrough_ddl = files_df.drop(source_col).schema.toDDL()
    return files_df.mapInArrow(
        write_files, f"{passthrough_ddl}, size_bytes bigint, md5 string"
    )


def fetch_splits(splits_df: DataFrame) -> DataFrame:
    """Add ``file_text``: the ``header_lines`` of the file at ``uri``, followed by one split.

    A split contains the data lines that begin in the byte range ``[start, end)``.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            splits = batch.select(["uri", "header_lines", "start", "end"]).to_pylist()
            buffer, buffered_bytes = [], 0
            for n_read, split in enumerate(splits, start=1):
                buffer.append(fs_cache.piece(**split))
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= _BUFFER_BYTES or n_read == len(splits):
                    output_batch = batch[n_read - len(buffer) : n_read]
                    yield output_batch.append_column("file_text", pa.array(buffer))
                    buffer, buffered_bytes = [], 0

    fetched_df = splits_df.mapInArrow(
        read_splits, f"{splits_df.schema.toDDL()}, file_text binary"
    )
    return fetched_df.withColumn("file_text", F.col("file_text").cast("string"))
