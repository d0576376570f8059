"""Tests for token files: lossless round trips, file format and selective reads."""

from __future__ import annotations

import io
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from airshed.llm.files import get_tokenizer_path
from airshed.llm.queries import WORD_TOKENIZER
from airshed.llm.seekable import SeekableReader, SeekableWriter
from airshed.llm.token_files import read_token_files, write_token_files
from tests.helpers import column, collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_df, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|> e \u0301 ΟΔΟΣ 1234\x1f\x85x",
    generate_text("long", 30_000),
]
TEXTS += [generate_text(n, 40) for n in range(60)]


@pytest.mark.parametrize(
    ("name", "end_id", "word_by_word"),
    [(WORD_TOKENIZER, 1, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_round_trip_preserves_all_documents_in_order(
    spark, lake, name, end_id, word_by_word
):
    rows = [
        (None, "no id"),
        *[(7 * n - 20, text) for n, text in enumerate(TEXTS)],
        *[(999, "twice")] * 2,
    ]
    documents_df = make_document_df(spark, rows[::-1])
    files_df = write_token_files(
        documents_df, lake.root, get_tokenizer_path(name), end_id, word_by_word, 300
    )

    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    expected = [
        [*encode(text or "", add_special_tokens=False).ids, end_id] for _, text in rows
    ]
    actual = collect_records(read_token_files(lake.root), "start")
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        np.cumsum([*map(len, expected)])
    )

    compressed = b"".join(
        Path(lake.root.path, file).read_bytes()
        for file in column(files_df, "file", "start")
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert np.array_equal(
        np.frombuffer(decompressed, "<u2" if end_id == 1 else "<u4"),
        np.concatenate(expected),
    )


def test_reads_only_requested_frames_and_ignores_orphan_files(spark, lake):
    documents_df = make_document_df(spark, [(n, generate_text(n)) for n in range(40)])
    files_df = write_token_files(
        documents_df, lake.root, get_tokenizer_path(WORD_TOKENIZER), 1, True
    )
    first_file = Path(lake.root.path, column(files_df, "file", "start")[0])
    first_file.with_name("abandoned.ids.zst").write_bytes(first_file.read_bytes())
    # Deliberately corrupt the first document's frame.
    first_file.write_bytes(b"\0" * 8 + first_file.read_bytes()[8:])
    assert column(read_token_files(lake.root, [39, 1, 500]), "doc_id", "doc_id") == [
        1,
        39,
    ]
    with pytest.raises(PythonException, match="frame 0 is damaged"):
        read_token_files(lake.root, [0]).collect()


def test_checksum_detects_corruption_in_decompressible_frame(tmp_path):
    writer = SeekableWriter((tmp_path / "ids").open("wb"), 2)
    writer.add(1, np.array([0x4141, 0x4242]))
    writer.close()
    content = (tmp_path / "ids").read_bytes()
    assert content.endswith(bytes.fromhex("02000000 80 b1ea928f"))
    with pytest.raises(ValueError, match="damaged"):
        SeekableReader(io.BytesIO(content.replace(b"AABB", b"AABC"))).ids(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(content[:-1]))


def test_empty_input_writes_no_files(spark, lake):
    files_df = write_token_files(
        make_document_df(spark, []), lake.root, get_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert files_df.collect() == read_token_files(lake.root).collect() == []
