"""Test the DataFrame-based lattice tokenizer against SentencePiece and brute-force segmentation."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from itertools import product

import pytest
import sentencepiece

from airshed.llm.files import get_tokenizer_path
from airshed.llm.lattice import segment_words
from airshed.llm.piece_coding import decode_pieces, encode_pieces
from airshed.llm.pieces import PieceTable
from airshed.llm.queries import PIECE_MODEL
from tests.helpers import column, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_df, generate_text


@pytest.fixture(scope="module")
def model() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )


def test_encoding_matches_sentencepiece(spark, model):
    rng = random.Random(5)
    random_texts = [
        model.decode(rng.choices(range(259, 32_000), k=30)) for _ in range(200)
    ]
    char_runs = [f"x{char * n}y" for char in " -=a\n" for n in (2, 15, 16, 17, 33, 300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *char_runs,
        random_texts[0].replace(" ", ""),
        "a▁b",
        generate_text(1, 40_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "same id"), (0, "same id")]
    encoded_df = encode_pieces(
        make_document_df(spark, rows), get_tokenizer_path(PIECE_MODEL), block_bytes=8000
    )
    assert Counter(
        (row.doc_id, row.round_trip, *row.piece_ids) for row in encoded_df.collect()
    ) == Counter(
        (doc_id, text != "a▁b", *model.encode(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encodes_empty_input_and_null_text(spark, rows):
    encoded_df = encode_pieces(
        make_document_df(spark, rows), get_tokenizer_path(PIECE_MODEL)
    )
    assert encoded_df.collect() == [(1, [], True)] * len(rows)


def test_decoding_matches_sentencepiece(spark, model):
    rng = random.Random(6)
    id_lists = [model.encode(text or "") for text in [*EDGE_CASE_TEXTS, "  leading"]]
    id_lists += [
        rng.choices([*range(300), 28_705], k=rng.randint(0, 6)) for _ in range(300)
    ]
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([*id_lists, [1, 2], [None, -1, 10**6], None]),
    )
    decoded_df = ids_df.withColumn(
        "text", decode_pieces("ids", get_tokenizer_path(PIECE_MODEL))
    )
    expected = [
        model.decode(ids) if ids else "" for ids in [*id_lists, [1, 2], [0, 0, 0]]
    ]
    assert column(decoded_df, "text", "n") == [*expected, None]


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(7)
    pieces = ["a", "b", "ab", "ba", "aa", "abb", "bab", "aaab"]
    vocab = {
        piece: (piece_id, -rng.uniform(1, 5))
        for piece_id, piece in enumerate(pieces, 1)
    }

    def iter_segmentations(word: str) -> Iterator[list[str]]:
        if not word:
            yield []
        for piece in filter(word.startswith, pieces):
            yield from (
                [piece, *rest] for rest in iter_segmentations(word[len(piece) :])
            )

    def log_likelihood(path: list[str]) -> float:
        return sum(vocab[piece][1] for piece in path)

    table = PieceTable.unigram(vocab)
    words = [
        "".join(letters) for n in range(1, 8) for letters in product("ab", repeat=n)
    ]
    ids_by_word = dict(
        segment_words(
            make_df(spark, "word string", zip([*words, "a?b"])), table
        ).collect()
    )
    assert ids_by_word["a?b"] == table.best_path("a?b") == [1, 0, 2]
    for word in words:
        path = [pieces[piece_id - 1] for piece_id in ids_by_word[word]]
        assert "".join(path) == word and ids_by_word[word] == table.best_path(word)
        assert log_likelihood(path) == pytest.approx(
            max(map(log_likelihood, iter_segmentations(word)))
        )
