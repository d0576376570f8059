"""Find near-duplicate documents with SimHash and multi-index hashing (Norouzi et al., 2012).

A 64-bit fingerprint is split into segments, each used as a hash table key. Two fingerprints within
Hamming distance ``max_distance`` differ by at most ``max_distance // segments`` bits in at least
one segment, so probing that small Hamming ball around each key finds every link. Two 32-bit
segments keep buckets nearly empty up to billions of documents, whereas four exact-match 16-bit
bands would put 10^5 documents in each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import (
    get_list_lengths,
    lengths_to_offsets,
    get_local_indices,
    slice_by_weight,
)
from airshed.llm.components import connected_components, compute_spanning_forest
from airshed.llm.grouping import with_group_totals
from airshed.operators.joins import salted_join
from airshed.operators.ranking import first_per_key
from airshed.storage.tables import Workspace, materialise

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority_bits = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority_bits).tobytes(), signed=True)


def simhash_fingerprint(
    text: str | Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of a text column as a signed long.

    Text is split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates. Text shorter than a shingle is treated
    as a single shingle. Null text or text with no words has a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = (item.as_py() or b"" for item in texts.cast(pa.binary()))
        return pa.array(
            [_compute_simhash(item, shingle_words) for item in encoded], pa.int64()
        )

    return simhash(text)


def find_fingerprint_links(
    fingerprints: DataFrame,
    workspace: Workspace,
    max_distance: int = MAX_HAMMING_DISTANCE,
    segments: int = 2,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return edges with the same connectivity as all ``fingerprint`` pairs within the distance.

    Probes join on segment keys rather than fingerprints, so a dense cluster of near-duplicates
    adds few rows: a key can only match keys in its Hamming ball. Skewed buckets are split into
    parts of about ``bucket_size``, which are verified against each other in separate tasks.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    segment_bounds = list(
        pairwise(64 * index // segments for index in range(segments + 1))
    )
    keys = F.array(
        *[
            F.col("fingerprint").bitwiseAND(_build_bitmask(range(*bits)))
            for bits in segment_bounds
        ]
    )
    entries = distinct.select("fingerprint", F.posexplode(keys).alias("segment", "key"))
    entries = with_group_totals(
        entries, ["key", "segment"], "fingerprint", n=F.count("*")
    )
    part = F.pmod(F.hash("fingerprint"), F.ceil(F.col("n") / bucket_size)).alias("part")
    buckets = entries.groupBy("key", "segment", part)
    hash_tables = workspace.keep(
        buckets.agg(F.collect_list("fingerprint").alias("held"))
    )

    radius = max_distance // segments
    flip_masks = F.array(
        *[
            F.array(*map(_build_bitmask, _enumerate_bit_flips(range(*bits), radius)))
            for bits in segment_bounds
        ]
    )
    probes = hash_tables.withColumn(
        "flip", F.explode(flip_masks[F.col("segment")])
    ).select(
        F.col("key").bitwiseXOR(F.col("flip")).alias("key"),
        "segment",
        F.struct("key", "part").alias("origin"),
        F.col("held").alias("sought"),
    )
    # Probe each bucket pair only from its larger key, and skip self-joins of singleton buckets.
    is_same_key = F.col("key") == F.col("origin.key")
    has_other_entries = (F.size("sought") > 1) | (F.col("origin.part") > 0)
    probes = probes.filter(
        (F.col("key") < F.col("origin.key")) | (is_same_key & has_other_entries)
    )
    candidates = probes.join(hash_tables, ["key", "segment"])
    candidates = candidates.filter(F.struct("key", "part") <= F.col("origin")).select(
        "sought", "held"
    )
    return candidates.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, root long",
    )


def _build_bitmask(bits: range | tuple[int, ...]) -> Column:
    unsigned = sum(1 << bit for bit in bits)
    return F.lit(int.from_bytes(unsigned.to_bytes(8), signed=True)).cast("long")


def _enumerate_bit_flips(bits: range, radius: int) -> list[tuple[int, ...]]:
    return [
        flipped_bits
        for count in range(radius + 1)
        for flipped_bits in combinations(bits, count)
    ]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare candidate pairs on all 64 bits and yield a spanning forest of the matches."""
    for batch in batches:
        n_pairs = get_list_lengths(batch["sought"]) * get_list_lengths(batch["held"])
        for row_slice in slice_by_weight(n_pairs, _PAIR_BATCH_SIZE):
            probes = batch["sought"][row_slice]
            buckets = batch["held"][row_slice]
            row_indices = np.repeat(np.arange(len(probes)), get_list_lengths(probes))
            bucket_sizes = get_list_lengths(buckets)[row_indices]
            bucket_offsets = lengths_to_offsets(get_list_lengths(buckets))[row_indices]
            candidate_indices = np.repeat(
                bucket_offsets, bucket_sizes
            ) + get_local_indices(bucket_sizes)
            left = np.repeat(probes.flatten().to_numpy(), bucket_sizes)
            right = buckets.flatten().to_numpy()[candidate_indices]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(compute_spanning_forest(left[is_match], right[is_match])),
                ["node", "root"],
            )


def with_fingerprint_component(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    **search_options: int,
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in the connected component of each ``fingerprint``.

    ``fingerprints`` must also have a ``doc_id`` column and is read twice. ``search_options`` are
    passed to ``find_fingerprint_links``.
    """
    with Workspace(fingerprints.sparkSession, "simhash") as workspace:
        links = workspace.keep(
            find_fingerprint_links(
                fingerprints, workspace, max_distance, **search_options
            )
        )
        roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    clustered = salted_join(fingerprints, roots, ["fingerprint"], "doc_id", "left")
    return clustered.withColumn("root", F.coalesce("root", "fingerprint"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Null, empty and blank
    texts all have fingerprint zero and are grouped as usual. Duplicate rows and null ids are
    preserved; ``component_id`` is null only if the group has no other id.
    """
    fingerprints = documents.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialise(fingerprints, "fingerprints")
    clustered = with_fingerprint_component(fingerprints, max_distance)
    return with_group_totals(
        clustered, ["root"], "doc_id", component_id=F.min("doc_id")
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``group_near_duplicates``.

    The row with the smallest ``doc_id`` is kept (nulls last). Rows with the same id and text are
    deduplicated; rows that share only an id are treated as different documents.
    """
    # Use a string key: with a struct, the join would not reuse the window's shuffle of the texts.
    doc_key = F.concat_ws("/", "doc_id", F.xxhash64("text")).alias("identity")
    fingerprints = documents.select(
        "doc_id",
        doc_key,
        simhash_fingerprint("text", shingle_words).alias("fingerprint"),
    )
    with Workspace(documents.sparkSession, "fingerprints") as workspace:
        clustered = with_fingerprint_component(
            workspace.keep(fingerprints), max_distance
        )
        representatives = first_per_key(
            clustered, ["root"], F.asc_nulls_last("doc_id"), "identity"
        )
        representative_keys = materialise(representatives.select("identity"), "keepers")
    keyed = documents.select(doc_key, F.struct("*").alias("row"))
    deduplicated = first_per_key(keyed, ["identity"], F.xxhash64("row"))
    return deduplicated.join(representative_keys, "identity").select("row.*")
