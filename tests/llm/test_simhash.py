"""Compare SimHash and its multi-index search with reference and brute-force implementations."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from airshed.llm import simhash
from airshed.llm.queries import read_table
from airshed.storage.tables import Workspace
from tests.helpers import make_df, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_df,
    get_query_plan,
    generate_text,
    find_connected_components,
)


def compute_reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    long_text = generate_text("long", 1500)
    near_duplicates = [
        long_text.replace(word, "changed", 1) for word in long_text.split()[::100]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        long_text.upper(),
        generate_text(1),
        generate_text(1),
        generate_text(2),
        generate_text(3, 34_000),
    ]
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    labels = find_connected_components(
        len(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert len(set(labels)) < len(set(fingerprints))

    actual = collect_records(
        simhash.group_near_duplicates(make_document_df(spark, enumerate(texts))),
        "doc_id",
    )
    assert [row["fingerprint"] % 2**64 for row in actual] == fingerprints
    assert [row["component_id"] for row in actual] == labels


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_size"), [(3, 2, 1024), (3, 2, 3), (6, 3, 5)]
)
def test_indexed_search_components_match_brute_force(
    spark, distance, segments, bucket_size
):
    rng = random.Random(distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for n_bits in [*range(1, 9)] * 12:
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), n_bits)),
        }
    fingerprints = sorted(
        fingerprints | {rng.getrandbits(18) << 46 | 0xABC for _ in range(60)}
    )
    index_by_fingerprint = {value: i for i, value in enumerate(fingerprints)}

    fingerprints_df = make_df(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    with Workspace(spark, "test") as workspace:
        link_rows = simhash.find_fingerprint_links(
            fingerprints_df, workspace, distance, segments, bucket_size
        ).collect()
    links = {
        tuple(sorted(index_by_fingerprint[endpoint % 2**64] for endpoint in link))
        for link in link_rows
    }
    assert find_connected_components(
        len(fingerprints), lambda a, b: (a, b) in links
    ) == find_connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, generate_text(1)),
        (None, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(2)),
    ]
    documents_df = make_document_df(
        spark, [*rows, (None, generate_text(3)), (8, None), (9, "")]
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [
            (3, generate_text(1)),
            (3, generate_text(2)),
            (None, generate_text(3)),
            (8, None),
        ]
    )


def test_texts_are_shuffled_once(spark, small_data, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = simhash.drop_near_duplicates(
        read_table(session, small_data, "documents")
    )
    assert get_query_plan(deduplicated_df, capsys).count("Exchange") == 2


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(make_document_df(spark, [])).collect() == []
