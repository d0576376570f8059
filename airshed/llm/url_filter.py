"""Filter URLs using only SQL functions: explicit rules first, then gradient-boosted trees.

The trees are trained with MLlib on lexical features of labelled URLs, then compiled to a single
``CASE`` expression so that scoring runs in the scan's generated code.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.grouping import LookupTable
from airshed.operators.ranking import SEED
from airshed.storage.lake import HadoopPath
from airshed.storage.tables import Workspace

ALLOW, BLOCK = "allow", "block"

MAX_TRAINING_URLS = 200_000

# Hostname keywords that indicate gambling, adult, pharmacy, spam and tracking sites.
ABUSE_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "viagra",
    "warez",
    "xxx",
)

FEATURES = (
    "length",
    "host_length",
    "host_depth",
    "path_depth",
    "digit_ratio",
    "host_digit_ratio",
    "entropy",
    "host_entropy",
    "n_parameters",
    "n_host_hyphens",
    "suffix_length",
    "suffix_share",
    "suffix_block_rate",
)

# Pseudocount that smooths a rare suffix's block rate towards the global rate.
_PRIOR_URLS = 20
_ROWS_PER_TASK = 50_000
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, name: str) -> UrlRule:
        """Parse a rule from its ``name``. A host without a path matches all paths."""
        host, _, path = name.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    @property
    def name(self) -> str:
        """The host and path, as in ``example.org/es/``."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return whether the rule matches a row from ``split_urls``."""
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


def _extract_url_part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def extract_host(url: str) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if there is no host.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def split_urls(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``query`` and ``suffix``; all are empty if ``url`` has no ``://``."""
    parts = {
        "host": extract_host("url"),
        "path": _extract_url_part("url", 2),
        "query": _extract_url_part("url", 3),
    }
    return urls.withColumns(parts).withColumn(
        "suffix", F.substring_index("host", ".", -1)
    )


def label_by_terms(urls: DataFrame, terms: Sequence[str] = ABUSE_TERMS) -> DataFrame:
    """Weakly label each ``url`` as ``blocked`` if any word in its host is one of ``terms``.

    Use this when manual labels are unavailable. The terms are not model features, so the trees
    learn the lexical patterns of such URLs instead.
    """
    words = F.split(extract_host("url"), "[^a-z]+")
    return urls.select(
        "url", F.arrays_overlap(words, F.lit(list(terms))).alias("blocked")
    )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.try_divide(
            F.length(F.replace(text, character)), F.length(text)
        )
        return acc - F.zeroifnull(probability * F.log2(probability))

    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term
    )


def _with_lexical_features(parsed_urls: DataFrame) -> DataFrame:
    def count_matches(text: Column | str, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return F.zeroifnull(F.try_divide(count_matches(text, "[0-9]"), F.length(text)))

    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    return parsed_urls.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length(host),
            "host_depth": count_matches(host, r"[^.]+"),
            "path_depth": count_matches("path", "[^/]+"),
            "digit_ratio": digit_ratio(url),
            "host_digit_ratio": digit_ratio(host),
            "entropy": _entropy(url),
            "host_entropy": _entropy(host),
            "n_parameters": count_matches("query", "[^&;]+"),
            "n_host_hyphens": count_matches(host, "-"),
            "suffix_length": F.length("suffix"),
        }
    )


@dataclass(frozen=True)
class UrlModel:
    """Training set statistics and fitted trees. ``trees`` is None unless both classes were seen."""

    suffixes: LookupTable
    block_rate: float
    trees: GBTClassificationModel | None = None

    def with_features(self, parsed_urls: DataFrame) -> DataFrame:
        """Add ``FEATURES`` to rows from ``split_urls``. Unseen suffixes get the global rate."""
        defaults = {"suffix_share": 0.0, "suffix_block_rate": self.block_rate}
        return _with_lexical_features(
            self.suffixes.onto(parsed_urls, "url").fillna(defaults)
        )

    def block_probability(self) -> Column:
        """Score a row from ``with_features``, or return the global rate if there are no trees."""
        if self.trees is None:
            return F.lit(self.block_rate)
        margin = " + ".join(
            f"{weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
            for tree, weight in zip(self.trees.trees, self.trees.treeWeights)
        )
        return 1 / (1 + F.exp(-2 * F.expr(margin)))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in MLlib's ``toDebugString`` output to a SQL expression."""
    line = next(lines).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return f"({line.removeprefix('Predict: ')}D)"
    left_sql = _tree_to_sql(lines)
    next(lines)
    condition = f"{FEATURES[int(split[1])]} <= {split[2]}D"
    return f"CASE WHEN {condition} THEN {left_sql} ELSE {_tree_to_sql(lines)} END"


def train_url_model(
    labelled: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    n_trees: int = 20,
    depth: int = 4,
) -> UrlModel:
    """Train a model on rows of ``url`` and ``blocked``, skipping rows where either is null.

    Suffix statistics are computed over all rows. The trees are fitted on a uniform sample of at
    most ``max_urls`` distinct rows, which is independent of input order and partitioning.
    """
    spark = labelled.sparkSession
    examples = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    n_urls, block_rate = examples.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()
    smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
        F.count("*") + _PRIOR_URLS
    )
    aggregations = (F.count("*") / n_urls).alias("suffix_share"), smoothed_rate.alias(
        "suffix_block_rate"
    )
    suffix_stats = split_urls(examples).groupBy("suffix").agg(*aggregations)
    suffixes = LookupTable.store(
        suffix_stats, "suffix", HadoopPath.scratch(spark, "suffixes")
    )
    baseline_model = UrlModel(suffixes, block_rate)
    if not 0 < block_rate < 1:
        return baseline_model

    hash_bucket = F.pmod(F.xxhash64(F.lit(SEED), "url"), F.lit(n_urls))
    sample = (
        examples.filter(hash_bucket < max_urls)
        .distinct()
        .orderBy(hash_bucket, "url", "label")
        .limit(max_urls)
    )
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.2, seed=SEED)
    with Workspace(spark, "url-model") as workspace:
        stored = workspace.store(
            baseline_model.with_features(split_urls(sample)).select("label", *FEATURES)
        )
        training_data = stored.rows.repartition(1 + stored.n_rows // _ROWS_PER_TASK)
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        return UrlModel(
            suffixes, block_rate, classifier.fit(assembler.transform(training_data))
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``page_id`` and ``url``.

    The longest matching rule applies, with ties going to the first listed. If no rule matches,
    ``rule`` is null and the URL is blocked when its ``block_probability`` exceeds 0.5. Null or
    malformed URLs get an empty host and path and are scored by the model. Null and duplicate ids
    are preserved.
    """
    rule_matches = [
        F.when(rule.fits(), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    scored = model.with_features(
        split_urls(pages.select("page_id", "url"))
    ).withColumns(
        {
            "ruling": F.coalesce(*rule_matches, F.lit(None).cast("array<string>")),
            "block_probability": model.block_probability(),
        }
    )
    model_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("ruling")[0].alias("rule"),
        F.coalesce(F.col("ruling")[1], model_verdict).alias("verdict"),
        "block_probability",
    )
