"""Quality filtering: reject documents whose text statistics are outliers within their peer group.

Fixed thresholds only suit one language and one kind of source. Instead, each (language, source)
group gets a robust location and covariance estimate, which tolerates contamination below 50%.
A document is rejected if its Mahalanobis distance from that estimate is too large.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from airshed.llm.grouping import LookupTable
from airshed.operators.joins import salted_join
from airshed.storage.lake import HadoopPath
from airshed.storage.tables import Workspace, materialise

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

FALSE_POSITIVE_RATE = 1e-6
MIN_PEERS = 30

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNT_FIELDS = (
    *BASE_COUNTS,
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_echoes",
)

# Minimum standard deviation of each transformed feature; smaller differences are noise.
FEATURE_SCALE_FLOORS = {
    "word_length": 0.15,
    "symbols": 0.03,
    "capitals": 0.06,
    "digits": 0.10,
    "punctuation": 0.05,
    "duplicate_lines": 0.12,
    "repeated_words": 0.15,
    "echoed_words": 0.08,
}

# Pseudocounts added to ratio denominators so a single anomaly does not reject a short text.
_PRIOR_CHARS = 200
_PRIOR_LINES = 4


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``_COUNT_FIELDS`` values for a UTF-8 encoded text."""

    def count_chars(characters: bytes) -> int:
        return int(byte_counts[np.frombuffer(characters, np.uint8)].sum())

    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_code_points = len(text) - int(byte_counts[0x80:0xC0].sum())
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        n_code_points - count_chars(string.whitespace.encode()),
        count_chars(SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_chars(string.ascii_uppercase.encode()),
        count_chars(string.digits.encode()),
        count_chars(string.punctuation.encode()),
        sum(map(eq, words, words[1:])),
    )


def text_counts(text: str | Column) -> Column:
    """Return a struct of counts for the full text; all are zero for null or blank text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by any 8-gram that occurs more than once.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNT_FIELDS))
    def count(texts: pa.Array) -> pa.Array:
        counts = [
            _compute_text_counts(item.as_py() or b"")
            for item in texts.cast(pa.binary())
        ]
        return pa.array(
            counts, pa.struct([(name, pa.int64()) for name in _COUNT_FIELDS])
        )

    # Mark the UDF nondeterministic so Catalyst does not inline it into every filter on its result.
    return count.asNondeterministic()(text)


def _add_quality_features(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Compute each document's counts, ``base_failed`` flag and transformed features."""

    def arcsine_sqrt(numerator: str, denominator: Column) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    with_counts = documents.select(
        passthrough_col,
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.to_json(F.array("lang", "source")).alias("group"),
        F.to_json(F.array("lang")).alias("language"),
        text_counts("text").alias("counts"),
    )
    n_words = F.col("n_words")
    smoothed_chars = F.col("word_chars") + _PRIOR_CHARS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return with_counts.select(*with_counts.columns[:-1], "counts.*").withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | too_repetitive,
            "word_length": F.log(F.try_divide("word_chars", n_words)),
            "symbols": arcsine_sqrt("n_symbols", smoothed_chars),
            "capitals": arcsine_sqrt("n_capitals", smoothed_chars),
            "digits": arcsine_sqrt("n_digits", smoothed_chars),
            "punctuation": arcsine_sqrt("n_punctuation", smoothed_chars),
            "duplicate_lines": arcsine_sqrt(
                "n_dup_lines", F.col("n_lines") + _PRIOR_LINES
            ),
            "repeated_words": arcsine_sqrt("n_repeat_words", n_words),
            "echoed_words": arcsine_sqrt("n_echoes", n_words),
        }
    )


def _fit_peer_estimates(features: DataFrame, min_peers: int) -> LookupTable:
    """Fit an estimate per group, falling back to its language's; each needs ``min_peers`` rows."""
    valid = features.filter(~F.col("base_failed"))
    group_keys = F.explode(F.array("group", "language")).alias("group")
    fitted = fit_robust_covariance(
        valid.select(group_keys, "row_key", *FEATURE_SCALE_FLOORS), FEATURE_SCALE_FLOORS
    ).rows
    fitted = fitted.filter(F.col("n") >= min_peers)
    estimate = F.struct("centre", "whitening")
    group_estimates = fitted.select("group", estimate.alias("own"))
    language_estimates = fitted.select(
        F.col("group").alias("language"), estimate.alias("pooled")
    )
    language_estimates = language_estimates.filter(F.json_array_length("language") == 1)
    groups = (
        valid.select("group", "language")
        .distinct()
        .join(group_estimates, "group", "left")
    )
    resolved = salted_join(groups, language_estimates, ["language"], "group", "left")
    resolved = resolved.select("group", F.inline(F.array(F.coalesce("own", "pooled"))))
    return LookupTable.store(
        resolved, "group", HadoopPath.scratch(features.sparkSession, "peers")
    )


def _add_quality_verdict(
    features: DataFrame, estimates: LookupTable, false_positive_rate: float
) -> DataFrame:
    threshold = math.sqrt(
        chi_square_quantile(1 - false_positive_rate, len(FEATURE_SCALE_FLOORS))
    )
    with_distance = estimates.onto(features, "row_key").withColumn(
        "distance", F.sqrt(squared_mahalanobis_distance(list(FEATURE_SCALE_FLOORS)))
    )
    is_outlier = F.coalesce(F.col("distance") > threshold, F.lit(False))
    return with_distance.withColumn("kept", ~F.col("base_failed") & ~is_outlier)


def assess_quality(
    documents: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Return counts and quality flags for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty ones) or more
    than 30% repeated words. These are excluded from fitting. For the rest, ``kept`` is false if
    ``distance`` exceeds the threshold for ``false_positive_rate`` under a normal distribution.

    A null language or source is a regular group key, and duplicate rows are each counted. Groups
    with fewer than ``min_peers`` documents fall back to the language-level estimate. If the
    language is also too small, ``distance`` is null and only the base rules apply.
    """
    features = materialise(
        _add_quality_features(documents, F.col("doc_id")), "text-statistics"
    )
    assessed = _add_quality_verdict(
        features, _fit_peer_estimates(features, min_peers), false_positive_rate
    )
    return assessed.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "distance")


def drop_low_quality(
    documents: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns.

    Text counts are recomputed to avoid shuffling the texts in a join with the quality flags.
    """
    with Workspace(documents.sparkSession, "text-statistics") as workspace:
        estimates = _fit_peer_estimates(
            workspace.keep(_add_quality_features(documents, F.col("doc_id"))), min_peers
        )
    features = _add_quality_features(documents, F.struct("*").alias("row"))
    return (
        _add_quality_verdict(features, estimates, false_positive_rate)
        .filter("kept")
        .select("row.*")
    )
