"""Represent a SentencePiece model as a piece table for Viterbi segmentation.

For a unigram model, the encoding is the lattice path with the highest total score. BPE scores only
encode merge order, and summing them would produce id sequences that downstream models never saw in
training. For BPE, all scores are therefore zero and each piece gets a transition constraint instead.

A piece is merged from its left and right parts if and only if the left part is still the last symbol
of the text before the right part when the merge is applied. This holds if that text's own last piece
is the left part, or a leftward extension of it by later merges. Numbering the pieces depth-first,
each as a child of its right part and with later merges first, puts those pieces in a contiguous
range. The longest piece that passes this range check is the last piece of the prefix's BPE encoding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import sentencepiece

SPACE_MARK = "▁"

# Sentinel piece numbers: one for word starts and unknown characters, and an upper bound.
NO_PIECE_NUMBER = -1
MAX_PIECE_NUMBER = 2**31 - 1

_UNKNOWN_PENALTY = 10.0


class Piece(NamedTuple):
    """A vocabulary piece, used as a lattice edge.

    The transition is allowed if the best path to the start of its last ``right`` characters ends
    in a piece whose ``number`` is between ``low`` and ``high``, inclusive.
    """

    id: int | None
    score: float
    right: int
    number: int = NO_PIECE_NUMBER
    low: int = NO_PIECE_NUMBER
    high: int = MAX_PIECE_NUMBER


@dataclass(frozen=True)
class PieceTable:
    """Pieces keyed by text (with plain spaces), plus fallbacks for out-of-vocabulary characters."""

    pieces: Mapping[str, Piece]
    unknown: Piece
    unknown_id: int = 0
    first_byte_id: int | None = None

    @property
    def longest(self) -> int:
        """Maximum piece length, which bounds the substrings to look up."""
        return max(map(len, self.pieces), default=1)

    @classmethod
    def unigram(
        cls, vocab: Mapping[str, tuple[int, float]], **fallback_ids: int | None
    ) -> PieceTable:
        """Build a unigram table from each piece's id and log-probability."""
        pieces = {text: Piece(*entry, right=len(text)) for text, entry in vocab.items()}
        min_score = min(piece.score for piece in pieces.values())
        return cls(pieces, Piece(None, min_score - _UNKNOWN_PENALTY, 1), **fallback_ids)

    @classmethod
    def bpe(
        cls, vocab: Mapping[str, tuple[int, float]], **fallback_ids: int | None
    ) -> PieceTable:
        """Build a BPE table from each piece's id and merge priority (highest first, ties leftmost)."""
        priority = {text: score for text, (_, score) in vocab.items()}
        merges = {
            text: pair for text in vocab if (pair := _find_last_merge(text, priority))
        }
        children = defaultdict(list)
        for text in sorted(merges, key=priority.get):
            children[merges[text][1]].append(text)

        preorder: dict[str, int] = {}
        subtree_end: dict[str, int] = {}

        def visit(text: str) -> None:
            preorder[text] = len(preorder)
            for child in children[text]:
                visit(child)
            subtree_end[text] = len(preorder) - 1

        pieces = {}
        for character in sorted(set("".join(vocab))):
            visit(character)
            pieces[character] = Piece(
                vocab.get(character, [None])[0], 0.0, 1, preorder[character]
            )
        for text, (left, right) in merges.items():
            later_merges = [
                child for child in children[left] if priority[child] < priority[text]
            ]
            low = preorder[left]
            high = subtree_end[later_merges[-1]] if later_merges else preorder[left]
            pieces[text] = Piece(
                vocab[text][0], 0.0, len(right), preorder[text], low, high
            )
        return cls(pieces, Piece(None, 0.0, 1), **fallback_ids)

    def best_path(self, word: str) -> list[int]:
        """Encode one word in linear time, using the same recurrence as ``lattice.segment_words``."""
        max_length = self.longest
        nodes = [(0.0, 0, self.unknown)]
        for end in range(1, len(word) + 1):
            candidates = []
            for start in range(max(0, end - max_length), end):
                piece = self.pieces.get(
                    word[start:end], self.unknown if end - start == 1 else None
                )
                if (
                    piece
                    and piece.low <= nodes[end - piece.right][2].number <= piece.high
                ):
                    candidates.append((nodes[start][0] + piece.score, start, piece))
            nodes.append(max(candidates, key=lambda candidate: candidate[0]))
        ids, end = [], len(word)
        while end:
            _, end, piece = nodes[end]
            ids += (
                [piece.id] if piece.id is not None else self._stand_in(word[end])[::-1]
            )
        return ids[::-1]

    def _stand_in(self, character: str) -> list[int]:
        if self.first_byte_id is None:
            return [self.unknown_id]
        return [self.first_byte_id + byte for byte in character.encode()]


def _find_last_merge(
    text: str, priority: Mapping[str, float]
) -> tuple[str, str] | None:
    """Return the final pair that BPE merges to form a piece, or None if the piece is unreachable."""
    symbols = list(text)
    while len(symbols) > 2:
        candidates = {
            pos: a + b
            for pos, (a, b) in enumerate(pairwise(symbols))
            if a + b in priority
        }
        if not candidates:
            return None
        pos = max(candidates, key=lambda i: priority[candidates[i]])
        if priority[candidates[pos]] < priority[text]:
            raise ValueError(
                f"the piece {text!r} is ranked before its part {candidates[pos]!r}"
            )
        symbols[pos : pos + 2] = [candidates[pos]]
    return (symbols[0], symbols[1]) if len(symbols) == 2 else None


def read_piece_table(model: sentencepiece.SentencePieceProcessor) -> PieceTable:
    """Build the table for a loaded unigram or BPE model. User-defined symbols are not supported."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    vocab = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): (
            piece_id,
            model.get_score(piece_id),
        )
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    zero_byte_id = model.piece_to_id("<0x00>")
    first_byte_id = zero_byte_id if model.is_byte(zero_byte_id) else None
    build_table = PieceTable.unigram if _is_unigram(model) else PieceTable.bpe
    return build_table(vocab, unknown_id=model.unk_id(), first_byte_id=first_byte_id)


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Probe for unigram-only n-best encoding, since the library does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
