"""End-to-end tests for the five pipeline stages, on a corpus with a test case for each stage."""

from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from airshed.llm.files import get_tokenizer_path
from airshed.llm.queries import PIECE_MODEL
from airshed.storage.lake import HadoopPath
from airshed.storage.tables import materialise
from tests.helpers import collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_df, generate_text

CLEAN_DOCS = [(n, generate_text(n), "en", ["a", "b", None][n % 3]) for n in range(90)]
LONG_DOC = (100, generate_text("long", 20_000), None, "a")
# The credential is made up for the test.
DOC_WITH_SECRET = (101, generate_text("leaky") + " password = notreal123", "en", "a")
NULL_ID_DOC = (None, generate_text("nameless"), "en", "a")
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, CLEAN_DOCS[1][1], "en", "a"),
    (201, LONG_DOC[1] + " more", None, "b"),
]
LOW_QUALITY_DOCS = [
    (300 + n, text, "en", "a")
    for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0).replace(" ", "$$ ")])
]


@pytest.fixture(scope="module")
def outputs(spark) -> list[list[dict]]:
    df = make_document_df(
        spark,
        [
            *CLEAN_DOCS,
            LONG_DOC,
            DOC_WITH_SECRET,
            NULL_ID_DOC,
            *DUPLICATE_DOCS,
            *LOW_QUALITY_DOCS,
        ],
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        df = materialise(stage(spark, df, "unused"), "stage")
        stage_outputs.append(collect_records(df, "doc_id"))
    return stage_outputs


def ids(rows: list) -> Counter:
    return Counter(row["doc_id"] if isinstance(row, dict) else row[0] for row in rows)


def test_intermediate_stages_return_document_columns(outputs):
    assert {tuple(rows[0]) for rows in outputs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }


def test_filters_low_quality_documents_then_deduplicates(outputs):
    assert ids(outputs[0]) == ids(
        [*CLEAN_DOCS, LONG_DOC, DOC_WITH_SECRET, NULL_ID_DOC, *DUPLICATE_DOCS]
    )
    assert ids(outputs[1]) == ids([*CLEAN_DOCS, LONG_DOC, DOC_WITH_SECRET, NULL_ID_DOC])


def test_masking_changes_only_the_secret(outputs):
    (changed,) = [
        after for before, after in zip(*outputs[1:3], strict=True) if before != after
    ]
    assert changed["text"] == DOC_WITH_SECRET[1].replace("notreal123", "[SECRET]")
    assert changed["n_chars"] == len(changed["text"])


def test_upsamples_documents_and_encodes_every_copy(outputs):
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    assert max(ids(outputs[3]).values()) == 2
    for document, encoded in zip(*outputs[3:], strict=True):
        assert (
            encoded["piece_ids"] == model.encode(document["text"])
            and encoded["round_trip"]
        )


def test_handles_empty_input_and_cleans_up_intermediate_outputs(spark, tmp_path):
    make_document_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    scratch_dir = HadoopPath.scratch(spark, "any").parent
    n_before = len(scratch_dir.names())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(scratch_dir.names()) == n_before + 1
