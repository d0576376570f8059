"""Read and write web pages as dictionary-compressed WARC archives with payload deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from airshed.llm.batches import MIB, rebatch_by_size
from airshed.llm.files import (
    TaskFolder,
    commit_manifest,
    read_manifest,
    repartition_by_file,
)
from airshed.llm.grouping import LookupTable
from airshed.llm.warc_format import begin_archive, build_page_record, read_pages
from airshed.operators.frames import as_schema
from airshed.operators.joins import salted_join
from airshed.storage.lake import HadoopPath
from airshed.storage.raw_files import get_arrow_uri
from airshed.storage.tables import Workspace

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 256 * MIB
TRAINING_BYTES = 4 * MIB

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,"
    " url string, payload binary"
)


def _take_bytes(items: Iterable[bytes], n_bytes: int) -> Iterator[bytes]:
    """Yield items until their total size reaches or exceeds ``n_bytes``."""
    for item in items:
        yield item
        n_bytes -= len(item)
        if n_bytes <= 0:
            return


def write_archives(
    pages_df: DataFrame,
    folder: HadoopPath,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the new manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as the response record and the others as revisit records. Each file has its own
    compression dictionary, trained on its first ``TRAINING_BYTES`` of records. ``captured_at`` sets
    the record timestamp and defaults to the current time.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``. A page
    with a null ID refers to a duplicate with a non-null ID, if one exists. Duplicate input rows
    produce identical records. Empty input produces no archive files.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    target = TaskFolder(get_arrow_uri(folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in rebatch_by_size(batches, MIB) for row in batch.to_pylist()
        )
        records = (build_page_record(**row, date=date) for row in rows)
        while samples := list(_take_bytes(records, min(TRAINING_BYTES, file_bytes))):
            file, stream = target.create(".warc.zst")
            with stream:
                compress = begin_archive(stream, samples, compression_level).compress
                frames = chain(
                    map(compress, samples),
                    _take_bytes(map(compress, records), file_bytes),
                )
                sizes = [stream.write(frame) for frame in frames]
                manifest_entry = {
                    "file": [file],
                    "n_records": [len(sizes)],
                    "n_bytes": [stream.tell()],
                }
            yield pa.record_batch(manifest_entry)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    duplicates_df = (
        hashed_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    is_original = F.col("original").eqNullSafe(F.col("page_id"))
    with Workspace(pages_df.sparkSession, "warc") as workspace:
        joined_df = LookupTable.store(duplicates_df, "digest", workspace.place()).onto(
            hashed_df, "page_id"
        )
        records_df = joined_df.withColumn(
            "refers_to", F.when(~is_original, F.col("original"))
        )
        return commit_manifest(
            records_df.drop("original").mapInArrow(write_partition, _MANIFEST_SCHEMA),
            folder,
        )


def read_archives(folder: HadoopPath) -> DataFrame:
    """Read the folder's archives into one row per record, validating each payload's digest.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) always describe the full payload. For
    revisit records, ``payload`` is null and ``refers_to`` is the response record's ``page_id``.
    Spaces, control characters and non-ASCII characters in ``url`` are percent-encoded.
    """
    source = TaskFolder(get_arrow_uri(folder))
    schema = to_arrow_schema(as_schema(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            buffer, buffer_bytes, n_records = [], 0, 0
            with source.open(entry["file"]) as stream:
                for n_records, page in enumerate(read_pages(stream), 1):
                    buffer.append(page)
                    buffer_bytes += page["payload_bytes"] + 1024
                    if buffer_bytes >= 8 * MIB:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffer_bytes = [], 0
            if n_records != entry["n_records"]:
                raise ValueError(
                    f"{entry['file']} has {n_records} of {entry['n_records']} records"
                )
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return repartition_by_file(read_manifest(folder), folder).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Resolve revisits in ``read_archives`` output and return ``page_id``, ``url`` and ``html``."""
    revisits_df = records_df.where(F.col("record_type") == "revisit").drop("payload")
    responses_df = records_df.where(F.col("record_type") == "response")
    revisit_digests_df = revisits_df.select("payload_digest").distinct()
    originals_df = responses_df.join(revisit_digests_df, "payload_digest", "left_semi")
    originals_df = originals_df.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    resolved_df = salted_join(
        revisits_df, originals_df, ["payload_digest"], "page_id", "left"
    )
    html = F.col("payload").cast("string").alias("html")
    return responses_df.unionByName(resolved_df).select("page_id", "url", html)
