"""Test main text extraction on sites with known articles, and the suffix array against a naive sort."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from airshed.llm import queries
from airshed.llm.boilerplate import (
    BoilerplateConfig,
    extract_main_text,
    build_suffix_array,
)
from airshed.llm.html_tokens import UNMARKED, tokenise
from tests.helpers import column, collect_records
from tests.llm.corpus import make_page_df, generate_text

# Some of this markup is deliberately malformed.
HTML_CASES = {
    "<P>a<b>b</b>\n c<br>d<p>&lt;i&gt; &amp;amp;&nbsp;&#x1D11E;": "ab c d <i> &amp; 𝄞",
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->1 < 2": "1 < 2",
    "<nav>menu</nav><div class='top-ad'>buy</div><p title='>'>text<form>name</form>": "text",
    "<ul><li><a href=/>Home</a> | <a>About</a></ul><p>see <a>this</a></div></p>": "see this",
    "<header>site</header>note<article><header><h1>A</h1></header><p>b</article>": "A b",
    "<main><p>a<span hidden>b</span> c<aside>d</aside><div id=userComments><p>e</main>": "a c",
    "<body class=sidebar><div class='has-sidebar shadow'>a<p class=notice>no<p>b": "a b",
    "<form><main><h1>Title</h1>teaser<article>body</article></main></form>": "Title body",
    "<form>Search<div><article>body<form>Reply</form></article></div>Send</form>": "body",
    "<div id=topbar>Log in</div><p>text<div class=reply>no</div><p class=copyright>2024": "text",
    "top<div role=main><p>text<p>Read: <a>another long headline</a></div>": "text",
    "<div>" * 5000 + "deep" + "</span>" * 5000 + "<a " * 5000: "deep",
}


def normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


@pytest.mark.parametrize("page", HTML_CASES, ids=range(len(HTML_CASES)))
def test_identifies_main_text_from_markup_only(page):
    tokens, zones = tokenise(page)
    content_tokens = [
        token
        for token, zone in zip(tokens.split(" "), zones, strict=True)
        if zone >= UNMARKED
    ]
    assert " ".join(content_tokens) == HTML_CASES[page]


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 400])
def test_suffixes_are_sorted_and_ranked(depth):
    tokens = np.random.default_rng(depth).integers(0, 3, 300)
    suffixes, rank = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    assert [prefixes[start] for start in suffixes] == sorted(prefixes)
    distinct_prefixes = sorted(set(prefixes))
    assert rank.tolist() == [distinct_prefixes.index(prefix) + 1 for prefix in prefixes]


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_removes_per_host_boilerplate_regardless_of_shard_size(spark, shard_bytes):
    notice = generate_text("notice", 12)
    legal = generate_text("legal", 30)
    quote = generate_text("quote", 25)
    cases: list[tuple[str | None, str | None, str]] = []
    for n in range(100):
        # The notice's page frequency is exactly at the template threshold; the quote is one page short.
        body = f"{generate_text(n, 20)} {quote if n < 39 else ''} end{n}"
        page = f"<div>{notice * (n >= 60)} start{n} {body}</div><div>{legal} visitor{n}</div>"
        cases.append((f"http://Plain.example/{n}", page, f"start{n} {body}"))
        article = f"<article><p>start{n} {body}<p>{notice if n % 2 else ''}<p>{legal}</article>"
        cases.append(
            (
                f"http://marked.example/{n}",
                article,
                f"start{n} {body} {notice * (n % 2)}",
            )
        )
    cases += [("http://other.example/", f"<p>{legal}", legal)] * 2
    cases += [
        ("http://copies.example/", f"<article>{legal} {n}", f"{legal} {n}")
        for n in range(9)
    ]
    cases += [(None, f"<p>{legal}<p>{n}", f"{legal} {n}") for n in range(3)]
    cases += [
        ("http://long.example/", generate_text(1, 100_000), generate_text(1, 100_000)),
        ("", None, ""),
        ("x", "", ""),
    ]

    pages_df = make_page_df(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    )
    result_df = extract_main_text(pages_df, BoilerplateConfig(shard_bytes=shard_bytes))
    assert column(result_df, "text", "page_id") == [
        normalize_whitespace(text) for *_, text in cases
    ]


def test_extracts_complete_articles_from_sample_data(spark, sample_data):
    pages = collect_records(queries.read_table(spark, sample_data, "pages"), "page_id")
    articles = [
        re.search("(?s)<article>(.*)</article>", page["html"])[1] for page in pages
    ]
    expected = [
        normalize_whitespace(html.unescape(re.sub("<[^>]*>", " ", article)))
        for article in articles
    ]
    actual = collect_records(queries.page_main_text(spark, sample_data), "page_id")
    assert [(row["text"], row["n_chars"]) for row in actual] == [
        (text, len(text)) for text in expected
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None)] * 2])
def test_handles_empty_input_and_null_html(spark, rows):
    assert extract_main_text(make_page_df(spark, rows)).collect() == [
        (None, None, "")
    ] * len(rows)
