"""Helpers for building small corpora. All test text, addresses and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "_salt block bucket counts file fingerprint group host identity key kept n names node payload"
    " root row row_key size spans start unit weight word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "é\u00a0ß 𝄞 İ\u2028\0 x\x0by\x0cz",
    "a" * 20_000,
]


def generate_text(seed: object, n_words: int = 120) -> str:
    """Generate pseudo-word sentences, one per line. Different seeds share no passages."""
    rng = random.Random(str(seed))
    syllables = "ba ce di fo gu la me ni po ru sa te vi wo zu an en in on".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]).capitalize() + "."
        for start in range(0, n_words, 15)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_document_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang, source])`` rows and add conflicting columns."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, full_rows))


def make_page_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))


def find_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the minimum node ID in its component by checking all pairs."""
    labels = list(range(n_nodes))
    for src, dst in combinations(range(n_nodes), 2):
        if labels[src] != labels[dst] and has_edge(src, dst):
            low, high = sorted([labels[src], labels[dst]])
            labels = [low if label == high else label for label in labels]
    return labels


def run_sql(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
