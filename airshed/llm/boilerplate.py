"""Extract the main text of web pages by removing boilerplate repeated across each host.

The token streams of a host's pages are concatenated and indexed with a suffix array, so suffixes
that share their first ``min_tokens`` tokens are adjacent. A prefix that occurs on enough distinct
pages is part of the host's template. Longer repeats are covered by overlapping prefixes. Tokens
covered by the template are removed, and unique runs are kept.

Large hosts are split into shards of bounded size, each with its own suffix array. No repeat is
missed: a prefix that occurs on a given fraction of all pages reaches that fraction in at least one
shard. Each shard generates candidates, which are then counted over the whole host, so the result
does not depend on the sharding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from airshed.llm.batches import (
    MIB,
    to_list_array,
    hash_texts,
    get_list_lengths,
    lengths_to_offsets,
    rebatch_by_size,
)
from airshed.llm.grouping import LookupTable
from airshed.llm.html_tokens import ARTICLE, MARKUP, UNMARKED, tokenise
from airshed.llm.url_filter import extract_host
from airshed.storage.lake import HadoopPath

_MIN_SHARD_PAGES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting a host's boilerplate.

    A run of ``min_tokens`` words and tags is boilerplate if it occurs on at least ``min_share`` of
    the host's pages, and on at least two. Inside a marked article, ``article_share`` and
    ``article_pages`` apply instead, because articles quote and copy each other. A block is removed
    entirely if at least ``block_share`` of its words are boilerplate, since the remainder is a
    template field such as a date or name.
    """

    min_tokens: int = 8
    min_share: float = 0.4
    article_share: float = 0.8
    article_pages: int = 8
    block_share: float = 0.6
    shard_bytes: int = 2 * MIB


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted to ``depth`` tokens by prefix doubling, and suffix ranks.

    ``tokens`` are non-negative integers. Suffixes of equal rank share their first ``depth`` tokens.
    """
    rank = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        keys = rank * (rank.max() + 1)
        keys[: max(0, len(rank) - step)] += rank[step:]
        suffixes = np.argsort(keys)
        rank[suffixes] = np.cumsum(np.diff(keys[suffixes], prepend=-1) != 0)
        sorted_depth += step
        if sorted_depth >= depth:
            return suffixes, rank


class _Shard:
    """The concatenated token streams of a subset of one host's pages."""

    def __init__(self, pages: pa.Table, min_tokens: int) -> None:
        streams = pc.split_pattern(pages["tokens"].combine_chunks(), " ")
        self.tokens = streams.flatten()
        self.numbered = self.tokens.dictionary_encode()
        self.offsets = lengths_to_offsets(get_list_lengths(streams))
        self.page = np.repeat(np.arange(len(pages)), get_list_lengths(streams))
        self.n_pages = len(pages)
        self.min_tokens = min_tokens
        # A match must not cross a page boundary.
        self.fits = (
            np.arange(len(self.tokens)) + min_tokens <= self.offsets[self.page + 1]
        )

    def prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        """Hash the first ``min_tokens`` tokens of each suffix, consistently across shards."""
        token_hashes = hash_texts(self.numbered.dictionary)[
            self.numbered.indices.to_numpy()
        ]
        prefix_hashes = np.zeros(len(suffixes), np.uint64)
        for offset in range(self.min_tokens):
            prefix_hashes = (
                prefix_hashes * _HASH_MULTIPLIER + token_hashes[suffixes + offset]
            )
        return prefix_hashes.view(np.int64)

    def occurrences(
        self, prefix_hashes: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its index in ``prefix_hashes``."""
        suffixes = np.flatnonzero(self.fits)
        matches = pc.index_in(self.prefixes(suffixes), prefix_hashes.combine_chunks())
        indices = matches.fill_null(-1).to_numpy()
        return suffixes[indices >= 0], indices[indices >= 0].astype(np.int64)

    def distinct_pages(
        self, suffixes: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Count the distinct pages in each group of suffixes."""
        pairs = np.sort(group_ids * self.n_pages + self.page[suffixes])
        distinct_pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return np.bincount(distinct_pairs // self.n_pages, minlength=n_groups)


def _find_candidate_prefixes(pages: pa.Table, config: BoilerplateConfig) -> pa.Table:
    """Use a suffix array to find prefixes on a large enough fraction of the shard's pages."""
    shard = _Shard(pages, config.min_tokens)
    suffixes, rank = build_suffix_array(
        shard.numbered.indices.to_numpy(), config.min_tokens
    )
    suffixes = suffixes[shard.fits[suffixes]]
    is_group_start = np.diff(rank[suffixes], prepend=0) != 0
    n_pages = shard.distinct_pages(suffixes, np.cumsum(is_group_start) - 1, 0)
    n_other_pages = pages["host_pages"][0].as_py() - len(pages)
    min_share = min(config.min_share, config.article_share)
    is_candidate = (n_pages / len(pages) >= min_share) & (n_pages + n_other_pages >= 2)
    candidates = shard.prefixes(suffixes[is_group_start][is_candidate])
    host_columns = pages.select(["host", "n_shards"]).take(
        np.zeros(len(candidates), int)
    )
    return host_columns.append_column("prefix", pa.array(candidates))


def _count_candidate_pages(
    pages: pa.Table, candidates: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    """Count the pages in this shard that contain each of the host's candidate prefixes."""
    n_pages = np.zeros(len(candidates), np.int64)
    if len(pages) and len(candidates):
        shard = _Shard(pages, config.min_tokens)
        n_pages = shard.distinct_pages(
            *shard.occurrences(candidates["prefix"]), len(candidates)
        )
    return candidates.drop_columns("shard").append_column("n_pages", pa.array(n_pages))


def _remove_boilerplate(
    pages: pa.Table, template: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    """Return each page's text, excluding template matches and words in the ``FURNITURE`` zone."""
    page_keys = pages.select(["page_id", "url"])
    if not len(pages):
        return page_keys.append_column("text", pa.array([], pa.string()))
    shard = _Shard(pages, config.min_tokens)
    zones = np.frombuffer(b"".join(pages["zones"].to_pylist()), np.uint8)
    starts, prefix_indices = shard.occurrences(template["prefix"])
    n_pages = template["n_pages"].to_numpy()[prefix_indices]
    page_share = n_pages / pages["host_pages"][0].as_py()

    def build_coverage_mask(match_starts: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(zones), bool)
        mask[(match_starts[:, None] + np.arange(config.min_tokens)).ravel()] = True
        return mask

    def compute_text_share(mask: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return (
            np.bincount(group_ids, mask)
            / np.maximum(np.bincount(group_ids, is_text), 1)
        )[group_ids]

    is_text = zones >= UNMARKED
    in_article = zones == ARTICLE
    meets_article_threshold = (page_share >= config.article_share) & (
        n_pages >= config.article_pages
    )
    default_starts = starts[page_share >= config.min_share]
    article_starts = starts[meets_article_threshold]
    is_boilerplate = is_text & np.where(
        in_article,
        build_coverage_mask(article_starts),
        build_coverage_mask(default_starts),
    )
    is_boilerplate |= is_text & (
        compute_text_share(is_boilerplate, np.cumsum(zones == MARKUP))
        >= config.block_share
    )
    # A page that would lose all its text, or most of its article, is a duplicate, not boilerplate.
    is_duplicate = compute_text_share(is_boilerplate, shard.page) >= np.where(
        in_article, 0.75, 1
    )
    is_content = is_text & (is_duplicate | ~is_boilerplate)
    page_words = to_list_array(
        shard.tokens.filter(is_content), lengths_to_offsets(is_content)[shard.offsets]
    )
    return page_keys.append_column("text", pc.binary_join(page_words, " "))


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in rebatch_by_size(batches, 4 * MIB):
        # Prepend a tag so that even an empty page produces a token.
        documents = ["<hr>" + (html or "") for html in pages["html"].to_pylist()]
        tokens, zones = zip(*map(tokenise, documents))
        tokenised = pages.drop_columns("html").append_column("tokens", pa.array(tokens))
        yield from tokenised.append_column("zones", pa.array(zones)).to_batches()


def _shard_pages(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Tokenise pages and add their ``host``, its page and shard counts, and their ``shard``."""
    # A page without a host gets a synthetic one, shared only by rows with the same id and URL.
    page_hash = F.xxhash64("page_id", "url")
    host = F.coalesce(
        F.nullif(extract_host("url"), F.lit("")), F.concat(F.lit("/"), page_hash)
    )
    with_host = pages.select("page_id", "url", "html", host.alias("host"))
    shards_by_size = F.ceil(F.zeroifnull(F.sum(F.octet_length("html"))) / shard_bytes)
    max_shards = F.floor(F.count("*") / _MIN_SHARD_PAGES)
    host_stats = with_host.groupBy("host").agg(
        F.count("*").alias("host_pages"),
        F.greatest(F.least(shards_by_size, max_shards), F.lit(1)).alias("n_shards"),
    )
    host_lookup = LookupTable.store(
        host_stats, "host", HadoopPath.scratch(pages.sparkSession, "hosts")
    )
    schema = f"{with_host.drop('html').schema.toDDL()}, tokens string, zones binary"
    tokenised = host_lookup.onto(
        with_host.mapInArrow(_tokenise_batches, schema), "page_id"
    )
    return tokenised.withColumn("shard", F.pmod(page_hash, F.col("n_shards")))


def _replicate_to_shards(prefixes: DataFrame) -> GroupedData:
    shards = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard")
    return prefixes.select("*", shards).groupBy("host", "shard")


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return each row's ``page_id`` and ``url``, with the main ``text`` extracted from ``html``.

    The text contains the page's blocks in order, with character references decoded and whitespace
    collapsed. Text repeated across the host is removed, as is anything marked up as a menu, advert,
    form, comment or similar. Null or empty html yields empty text. Pages without a host are
    filtered by markup alone. Null and duplicate ids are preserved, and every row counts as a page.
    Duplicate pages keep their text.
    """
    tokenised = _shard_pages(pages, config.shard_bytes)
    shards = tokenised.groupBy("host", "shard")
    prefix_schema = "host string, n_shards long, prefix long"
    candidates = shards.applyInArrow(
        lambda shard: _find_candidate_prefixes(shard, config), prefix_schema
    ).distinct()
    counts = shards.cogroup(_replicate_to_shards(candidates)).applyInArrow(
        lambda shard, prefixes: _count_candidate_pages(shard, prefixes, config),
        f"{prefix_schema}, n_pages long",
    )
    template = counts.groupBy(*candidates.columns).agg(
        F.sum("n_pages").alias("n_pages")
    )
    return shards.cogroup(
        _replicate_to_shards(template.filter(F.col("n_pages") >= 2))
    ).applyInArrow(
        lambda shard, prefixes: _remove_boilerplate(shard, prefixes, config),
        f"{tokenised.select('page_id', 'url').schema.toDDL()}, text string",
    )
