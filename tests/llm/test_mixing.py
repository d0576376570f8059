"""Test mixing targets against a water-filling reference, and the invariants of dependent rounding."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from airshed.llm import mixing
from tests.helpers import collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_df

# Sorted by code point, which differs from both dictionary order and UTF-16 order.
SOURCES = ["", "B", "a", "tiny", "é", "\uff21", "𝄞", None]
LOW_FAN_IN_MIX = mixing.MixConfig(fan_in=8)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    sources = rng.choices(SOURCES, [4, 8, 30, 0, 8, 8, 4, 8], k=700)
    rows = [("w\t" * rng.randint(1, 60), source) for source in sources]
    rows += [(text, "tiny") for text in EDGE_CASE_TEXTS]
    rows_with_ids = [
        (doc_id, text, "en", source) for doc_id, (text, source) in enumerate(rows)
    ]
    return make_document_df(
        spark, [*rows_with_ids, *rows_with_ids[:5], (None, "no id", None, None)]
    )


@pytest.fixture(scope="module")
def plan(documents) -> list[dict]:
    return collect_records(mixing.plan_mix(documents, LOW_FAN_IN_MIX), "doc_id")


def total(plan: list[dict], column_name: str, source: str | None) -> int:
    return sum(row[column_name] for row in plan if row["source"] == source)


def test_redistributes_excess_from_capped_sources(plan):
    sizes = np.array([total(plan, "size", source) for source in SOURCES])
    weights = np.resize([5, 2, 1], len(SOURCES))
    targets = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := np.maximum(targets - 2 * sizes, 0).sum()) > 0:
        uncapped_weights = weights * (targets < 2 * sizes)
        targets = (
            np.minimum(targets, 2 * sizes)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    assert len(plan) == 713 and total(plan, "size", "tiny") == 10
    for row in plan:
        index = SOURCES.index(row["source"])
        assert (row["source_size"], row["target"]) == (
            sizes[index],
            pytest.approx(targets[index]),
        )


def test_each_source_meets_its_target_within_half_a_document(plan):
    for row in plan:
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
    for source, target in {(row["source"], row["target"]) for row in plan}:
        doc_sizes = Counter()
        for row in plan:
            doc_sizes[row["doc_id"]] += row["size"] * (row["source"] == source)
        assert (
            abs(total(plan, "taken", source) - target)
            <= max(doc_sizes.values()) / 2 + 1e-6
        )


def test_mixed_corpus_matches_plan_regardless_of_partitioning(documents, plan):
    mixed_df = mixing.apply_mix(documents.repartition(5), LOW_FAN_IN_MIX)
    assert mixed_df.columns == documents.columns
    expected = Counter(row["doc_id"] for row in plan for _ in range(row["copies"]))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_pivotal_sampling_preserves_total_and_expected_values():
    sizes = np.array([10, 0, 3, 50, 7, 7])
    masses = np.array([4.0, 0, 2.5, 5, 7, 0.5])
    outcomes = []
    for draws in np.random.default_rng(1).random((20_000, len(sizes))):
        sampled_masses, pivot = mixing.pivotal_sample(sizes, masses, draws)
        assert all(
            mass in (0, sizes[i]) for i, mass in enumerate(sampled_masses) if i != pivot
        )
        outcomes.append(sampled_masses)
    assert np.sum(outcomes, axis=1) == pytest.approx(masses.sum())
    assert np.mean(outcomes, axis=0) == pytest.approx(masses, abs=0.15)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_zero_targets(spark, rows):
    result_df = mixing.plan_mix(make_document_df(spark, rows)).select(
        "size", "target", "taken"
    )
    assert result_df.collect() == [(0, 0, 0)] * len(rows)
