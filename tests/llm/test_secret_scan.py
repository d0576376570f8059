"""Compare the indexed secret scan with running every pattern on every text.

All credentials here are fake test values and grant no access.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.trigrams import Query, build_trigram_query
from tests.helpers import column
from tests.llm.corpus import EDGE_CASE_TEXTS

FAKE_SECRETS = [
    "AKIA" + "X" * 16,
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "x" * 20,
    "AIzaSy" + "x" * 33,
    ".".join(["eyJ" + "x" * 9] * 3),
    "Authorization: Bearer " + "x" * 20,
    "db://user:made-up@host.example",
    "\n".join(["-----BEGIN PRIVATE KEY-----", "xxxx", "-----END PRIVATE KEY-----"]),
]
TEXT_FRAGMENTS = [
    *FAKE_SECRETS,
    "Token",
    "API_KEY",
    "apikey",
    "paſſword",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    " ",
    "\n",
]
TEXT_FRAGMENTS += [
    "token: ",
    "secret='",
    "abc",
    "0123456789ab",
    "AKIA",
    "Q" * 15,
    "é",
    "𝄞",
    "İ",
]


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(9)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)
    ]
    many_secrets_text = "é token=abcdef " * 20_000
    return [
        *EDGE_CASE_TEXTS,
        *FAKE_SECRETS,
        *random_texts,
        "token: token: abcdefg",
        "token=" + "f" * 24,
        many_secrets_text,
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.data(),
    st.sampled_from(
        ["ab(cd|e+f)?gh", "x(abc)+y|q[rs]t", "a[^b]cde{2,}f", r"(?i)foo\b.bar"]
    ),
)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(text, build_trigram_query(pattern))
