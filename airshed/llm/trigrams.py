"""Build a trigram inverted index and search it with Boolean queries derived from regexes.

Any text that matches a pattern must contain certain trigrams: ``api_?key`` requires ``api`` and
``key``, plus either ``pik`` and ``ike`` or ``pi_``, ``i_k`` and ``_ke``. Intersecting their posting
lists leaves few candidate texts to run the pattern on (Cox, 2012). The index and queries are
lowercased and use only ASCII trigrams, which can cause false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of exact strings tracked per subpattern; larger sets are treated as a wildcard.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset[Query | str] = frozenset()

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def holds(self, text_trigrams: Column) -> Column:
        """Return whether an array of a text's trigrams satisfies the query."""
        conditions = [
            (
                F.array_contains(text_trigrams, term)
                if isinstance(term, str)
                else term.holds(text_trigrams)
            )
            for term in self.terms
        ]
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


MATCH_ALL = Query(needs_all=True)


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _query_for_strings(exact_strings: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in exact_strings
    )


def build_trigram_query(pattern: str) -> Query:
    """Build the query that every match must satisfy, or ``MATCH_ALL`` if no trigram is required.

    The pattern is parsed by Python but executed by Java, so it must mean the same in both.
    """
    return _analyze_sequence(_parser.parse(pattern, re.ASCII))[1]


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings a sequence matches (None if there are too many) and its query."""
    exact_strings, required_queries, is_exact = {""}, [], True
    for item in items:
        item_strings, item_query = _analyze_item(*item)
        if (
            item_strings is not None
            and len(exact_strings) * len(item_strings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in item_strings
            }
        else:
            required_queries += [_query_for_strings(exact_strings), item_query]
            exact_strings, is_exact = item_strings or {""}, False
    return exact_strings if is_exact else None, _all_of(
        [*required_queries, _query_for_strings(exact_strings)]
    )


def _analyze_item(op: object, argument: object) -> tuple[set[str] | None, Query]:
    match op, argument:
        case ops.LITERAL, code if code < 128:
            return {chr(code).lower()}, MATCH_ALL
        case ops.IN, members:
            return _analyze_alternation([_analyze_item(*member) for member in members])
        case ops.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case ops.SUBPATTERN, (*_, inner):
            return _analyze_sequence(inner)
        case ops.MAX_REPEAT | ops.MIN_REPEAT, (0, 1, inner):
            return _analyze_alternation(
                [_analyze_sequence([]), _analyze_sequence(inner)]
            )
        case ops.MAX_REPEAT | ops.MIN_REPEAT, (min_repeats, _, inner) if (
            min_repeats > 0
        ):
            return None, _analyze_sequence(inner)[1]
        case ops.AT | ops.ASSERT | ops.ASSERT_NOT, _:
            return {""}, MATCH_ALL
    return None, MATCH_ALL


def _analyze_alternation(
    alternatives: list[tuple[set[str] | None, Query]],
) -> tuple[set[str] | None, Query]:
    string_sets, queries = zip(*alternatives)
    return None if None in string_sets else set().union(*string_sets), _any_of(queries)


def build_trigram_postings(texts: DataFrame) -> DataFrame:
    """Index rows of ``key`` and ``text`` as one (``trigram``, ``key``) posting per occurrence.

    The result can be stored, after ``distinct``, for reuse with later rules. If it is searched
    directly, Catalyst filters to the queried trigrams during the scan, so no others are shuffled.
    """
    # Slicing binary takes constant time, whereas slicing a string scans it from the start.
    lowercased = texts.select("key", F.lower("text").cast("binary").alias("bytes"))
    last_start = F.greatest(F.length("bytes") - 2, F.lit(1))
    with_positions = lowercased.select(
        "key", "bytes", F.explode(F.sequence(F.lit(1), last_start)).alias("at")
    )
    return with_positions.select(
        F.substring("bytes", "at", 3).cast("string").alias("trigram"), "key"
    )


def search_postings(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``key`` that matches at least one query, with the matching query ``names``.

    Postings are intersected by grouping on key, so the long posting list of a common trigram is
    never collected.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    trigrams_by_key = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .distinct()
        .groupBy("key")
        .agg(F.collect_list("trigram").alias("present"))
    )
    names = [
        F.when(query.holds(F.col("present")), name) for name, query in queries.items()
    ]
    matched_names = F.array_compact(F.array(*names).cast("array<string>"))
    return trigrams_by_key.select("key", matched_names.alias("names")).filter(
        F.size("names") > 0
    )
