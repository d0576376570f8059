"""Test URL rules on known cases and the tree model on holdout hosts. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.ml.feature import VectorAssembler

from airshed.llm import url_filter
from airshed.llm.queries import URL_RULES
from airshed.llm.url_filter import ALLOW, BLOCK, FEATURES, UrlModel
from tests.helpers import column, make_df, collect_records
from tests.llm.corpus import make_page_df, get_query_plan, generate_text

LABELLED_URLS_SCHEMA = "url string, blocked boolean"

CASES = {
    "http://WWW.Example.ORG/es/1?x=/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
    "x://com/fr/\n?u=http://a.com/de/": ("com", "/fr/\n", "com/fr/", ALLOW),
    "://É.com/de/": ("É.com", "/de/", "com/de/", BLOCK),
    "http://example.org?/es/": ("example.org", "", None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "http://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, None),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs where a different feature identifies each blocked URL type."""
    rng, labelled_urls = random.Random(seed), []
    for _ in range(count):
        domain, page = generate_text(rng.random(), 2).lower().strip(".").split()
        blocked_urls = [
            f"http://{rng.getrandbits(60):x}.example/{page}",
            f"http://{domain}.invalid/{page}",
            f"http://{domain}.example/?a&b&c&d",
        ]
        is_blocked = rng.random() < 0.3
        labelled_urls.append(
            (
                (
                    rng.choice(blocked_urls)
                    if is_blocked
                    else f"http://{domain}.example/{page}?p"
                ),
                is_blocked,
            )
        )
    return labelled_urls


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    labelled_df = make_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [*generate_labelled_urls(1, 900), (None, True), ("http://a/", None)],
    )
    return url_filter.train_url_model(labelled_df, max_urls=600, n_trees=5)


def test_longest_matching_rule_takes_precedence(spark, model, capsys):
    pages_df = make_page_df(
        spark,
        [(n, url, None) for n, url in enumerate(CASES)] + [(None, None, None)] * 2,
    )
    classified_df = url_filter.classify_urls(pages_df, URL_RULES, model)
    for row, expected in zip(
        collect_records(classified_df, "page_id"),
        [*CASES.values(), *[CASES[None]] * 2],
        strict=True,
    ):
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected)
        ] == expected
        assert row["verdict"] in (ALLOW, BLOCK)
    assert not re.search(
        "Python|Pandas|Arrow|UDF", get_query_plan(classified_df, capsys)
    )


def test_model_accuracy_on_holdout_urls(spark, model):
    holdout_urls = generate_labelled_urls(2, 400)
    pages_df = make_page_df(
        spark, [(n, url, None) for n, (url, _) in enumerate(holdout_urls)]
    )
    verdicts = column(
        url_filter.classify_urls(pages_df, [], model), "verdict", "page_id"
    )
    assert (
        sum(
            (verdict == BLOCK) == is_blocked
            for verdict, (_, is_blocked) in zip(verdicts, holdout_urls)
        )
        >= 392
    )


def test_block_probability_expression_matches_model_output(spark, model):
    features_df = model.with_features(
        url_filter.split_urls(
            make_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(3, 50))
        )
    )
    vectors_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(features_df)
    probabilities_df = model.trees.transform(vectors_df).select(
        "probability", model.block_probability()
    )
    assert all(
        model_probs[1] == pytest.approx(expr_prob)
        for model_probs, expr_prob in probabilities_df.collect()
    )


def test_extracts_url_features(spark, model):
    url_df = make_df(spark, "url string", [("http://a1-b.a1-b/x/y/?p=1&q",)])
    (row,) = collect_records(model.with_features(url_filter.split_urls(url_df)))
    counts = [
        row[name]
        for name in (
            "length",
            "host_depth",
            "path_depth",
            "n_parameters",
            "n_host_hyphens",
        )
    ]
    assert counts == [27, 2, 2, 2, 2]
    assert (row["digit_ratio"], row["host_entropy"]) == pytest.approx(
        (3 / 27, 2.281), abs=1e-3
    )
    assert (row["suffix_share"], row["suffix_block_rate"]) == (0, model.block_rate)


@pytest.mark.parametrize("urls", [[], ["http://alphabet.example/casino", None]])
def test_only_rules_block_without_positive_training_examples(spark, urls):
    pages_df = make_page_df(spark, [(1, url, None) for url in urls])
    untrained_model = url_filter.train_url_model(url_filter.label_by_terms(pages_df))
    assert column(
        url_filter.classify_urls(pages_df, URL_RULES, untrained_model), "verdict"
    ) == [ALLOW] * len(urls)
