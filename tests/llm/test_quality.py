"""Test text counts against a reference implementation, and robust estimates with injected outliers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.llm import covariance, quality, queries
from tests.helpers import make_df, collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_df, generate_text

# Deliberately corrupted texts, made up for the tests.
LOW_QUALITY_TEXTS = [
    generate_text("a").replace(" ", "### "),
    generate_text("b").replace(" ", " | "),
    generate_text("c").upper(),
    " ".join(str(n**3) for n in range(100, 200)),
    " ".join(f"{word} " * 5 for word in generate_text("d", 30).split()),
]


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    passage = generate_text("twice", 15)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "x " * 9,
        "a\n\n \na\na\r\n \na",
        generate_text("long", 30_000),
    ]
    edge_cases += [f"{passage} {generate_text(n, n)} {passage}" for n in (69, 70)]
    groups = {
        ("en", "web"): [generate_text(n, 40 + 7 * n) for n in range(60)]
        + LOW_QUALITY_TEXTS * 4,
        ("en", "shouting"): [generate_text(n).upper() for n in range(40)]
        + [generate_text("calm")],
        ("en", "small"): [LOW_QUALITY_TEXTS[0], generate_text("small")],
        (None, None): [generate_text("copied")] * 40
        + [generate_text("other"), LOW_QUALITY_TEXTS[0]],
        ("rare", "web"): [LOW_QUALITY_TEXTS[0], *edge_cases],
    }
    rows = [(text, *group) for group, texts in groups.items() for text in texts]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def verdicts(spark, corpus) -> list[dict]:
    return collect_records(
        quality.assess_quality(make_document_df(spark, corpus)), "doc_id"
    )


def get_rejected_texts(
    corpus: list[tuple], verdicts: list[dict], *group_key: str | None
) -> list[str]:
    return [
        row[1]
        for row, verdict in zip(corpus, verdicts)
        if row[2:] == group_key and not verdict["kept"]
    ]


def test_counts_and_base_rules_match_reference(corpus, verdicts):
    for row, verdict in zip(corpus, verdicts, strict=True):
        n_words, *_, n_repeated = expected_counts = compute_reference_counts(row[1])
        assert tuple(verdict[name] for name in quality.BASE_COUNTS) == expected_counts
        assert verdict["base_failed"] == (
            n_words < 20 or 100 * n_repeated > 30 * n_words
        )
        assert not (verdict["base_failed"] and verdict["kept"])


def test_detects_outliers_at_25_percent_contamination(corpus, verdicts):
    assert get_rejected_texts(corpus, verdicts, "en", "web") == LOW_QUALITY_TEXTS * 4


def test_detects_outliers_per_source(corpus, verdicts):
    assert get_rejected_texts(corpus, verdicts, "en", "shouting") == [
        generate_text("calm")
    ]


def test_keeps_clean_texts_in_group_dominated_by_duplicates(corpus, verdicts):
    assert get_rejected_texts(corpus, verdicts, None, None) == [LOW_QUALITY_TEXTS[0]]


def test_small_groups_fall_back_to_language_then_base_rules(corpus, verdicts):
    assert get_rejected_texts(corpus, verdicts, "en", "small") == [LOW_QUALITY_TEXTS[0]]
    rare_lang_verdicts = [
        verdict for row, verdict in zip(corpus, verdicts) if row[2] == "rare"
    ]
    assert all(
        row["distance"] is None and row["kept"] != row["base_failed"]
        for row in rare_lang_verdicts
    )


def test_robust_covariance_recovers_correlated_gaussian_under_contamination(spark):
    rng = np.random.default_rng(0)
    true_cov = np.array([[4.0, 1.8], [1.8, 1.0]])
    values = np.vstack(
        [
            rng.multivariate_normal([1, 2], true_cov, 7000),
            rng.normal([4, -6], 1, (3000, 2)),
        ]
    )
    rows = [("g", row_key, *point) for row_key, point in enumerate(values.tolist())]
    points_df = make_df(spark, "group string, row_key long, x double, y double", rows)
    (estimate,) = collect_records(
        covariance.fit_robust_covariance(points_df, {"x": 0.01, "y": 0.01}).rows
    )
    whitening = np.reshape(estimate["whitening"], (2, 2))
    assert estimate["n"] == 10_000
    assert estimate["centre"] == pytest.approx([1, 2], abs=0.1)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(true_cov, rel=0.15)


def test_verdicts_agree_with_held_out_labels(spark, sample_data):
    labels_df = queries.read_table(spark, sample_data, "labels")
    verdicts_df = queries.quality_verdicts(spark, sample_data).filter(
        ~F.col("base_failed")
    )
    keep_rates_df = (
        verdicts_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_empty_input_returns_no_verdicts(spark):
    assert quality.assess_quality(make_document_df(spark, [])).collect() == []
