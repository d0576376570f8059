"""End-to-end CLI tests for the corpus jobs, chained through their input and output paths."""

from __future__ import annotations

from collections import Counter
from itertools import count

import pytest

from airshed.llm import cli
from airshed.llm.files import get_tokenizer_path
from airshed.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from tests.helpers import make_df
from tests.llm.corpus import make_document_df, make_page_df, generate_text

PAGES = [
    (
        n,
        f"https://site.example.org/{section}/{n}",
        f"<nav>Home</nav><article>Story {n}</article>",
    )
    for n, section in enumerate(["docs", "ads"])
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs jobs in sequence on a DataFrame and collects the final output."""
    paths = (str(tmp_path / str(index)) for index in count())

    def run_jobs(df, *jobs: str) -> list:
        df.write.parquet(input_path := next(paths))
        for job, output_path in zip(jobs, paths):
            name, *options = job.split()
            assert cli.main([name, input_path, output_path, *options]) == 0
            input_path = output_path
        return sorted(spark.read.parquet(input_path).collect())

    return run_jobs


def test_extracts_text_after_archive_round_trip(spark, run):
    result = run(make_page_df(spark, PAGES), "archive", "restore", "extract")
    assert [row.text for row in result] == ["Story 0", "Story 1"]


def test_urls_job_applies_allow_and_block_options(spark, run):
    result = run(
        make_page_df(spark, PAGES), "urls --allow org --block Example.org/ads/"
    )
    expected = [("org/", "allow"), ("example.org/ads/", "block")]
    assert [(row.rule, row.verdict) for row in result] == expected


def test_vectors_job_respects_min_cosine(spark, run):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0), (3, [-1.0, 0.0], 0)]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<float>, label int", rows
    )
    assert [
        row.component_id for row in run(embeddings_df, "vectors --min-cosine 0.7")
    ] == [1, 1, 3]


def test_documents_are_filtered_masked_and_mixed(spark, run):
    # The credential is made up for the test.
    rows = [
        (1, generate_text(1)),
        (2, generate_text(1)),
        (3, None),
        (4, generate_text(4) + " token=notreal123"),
    ]
    jobs = ["quality", "dedup", "mask --mask ***", "mix --budget 3 --max-epochs 3"]
    text_counts = Counter(row.text for row in run(make_document_df(spark, rows), *jobs))
    assert text_counts == {generate_text(1): 3, generate_text(4) + " token=***": 3}


def test_pieces_and_tokens_jobs_encode_documents(spark, run):
    documents_df = make_document_df(spark, [(1, "one"), (2, "two words")])
    pieces = run(documents_df, f"pieces --model {get_tokenizer_path(PIECE_MODEL)}")
    assert [(row.doc_id, row.round_trip) for row in pieces] == [(1, True), (2, True)]
    tokens_job = f"tokens --tokenizer {get_tokenizer_path(WORD_TOKENIZER)} --end-id 1"
    (fetched,) = run(documents_df, tokens_job, "fetch --doc-ids 2")
    assert (fetched.doc_id, fetched.start, fetched.n_tokens) == (2, 2, 3)


def test_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "earlier.txt").write_text("earlier")
    assert cli.main(["archive", "unread", str(tmp_path)]) == 1
    assert [file.name for file in tmp_path.iterdir()] == ["earlier.txt"]
