"""SentencePiece encoding and decoding of a corpus, segmenting each distinct word only once.

Joining every word occurrence to its ids and regrouping by document would shuffle several times the
corpus size. Instead, texts are staged as blocks in the shared folder and never shuffled. Each block
emits lookup requests for its distinct words, the lattice segments the distinct words across all
blocks, and each block encodes its texts from the responses. A frequent word therefore costs only
one lookup per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import (
    MIB,
    to_list_array,
    hash_texts,
    get_list_lengths,
    lengths_to_offsets,
    gather_and_concat,
    slice_by_weight,
    rebatch_by_size,
)
from airshed.llm.files import TaskFolder, commit_manifest, read_manifest
from airshed.llm.lattice import segment_words
from airshed.llm.pieces import SPACE_MARK, PieceTable, read_piece_table
from airshed.session import get_shuffle_partitions
from airshed.storage.lake import HadoopPath
from airshed.storage.raw_files import get_arrow_uri

BLOCK_BYTES = 32 * MIB
LATTICE_WORD_BYTES = 256

_ID_LIST_TYPE = pa.list_(pa.int32())

# A word's edges are roughly 100x its size in bytes, so even a small corpus needs many tasks.
_TASKS_PER_CORE = 12


@dataclass(frozen=True)
class _PreTokenizer:
    """Normalises texts and splits them into words at character boundaries that no piece spans."""

    model: sentencepiece.SentencePieceProcessor
    is_cut: np.ndarray

    @classmethod
    def of(
        cls, model: sentencepiece.SentencePieceProcessor, piece_table: PieceTable
    ) -> _PreTokenizer:
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for prev_byte, next_byte in {
            pair for text in piece_table.pieces for pair in pairwise(text.encode())
        }:
            is_boundary[prev_byte, next_byte] = False
        return cls(model, is_boundary.ravel())

    def index(self, batches: list[pa.Table]) -> tuple[pa.Array, list[pa.ListArray]]:
        """Return a block's word dictionary (empty word first) and each batch's texts as indices."""
        tokenized = [self._cut(batch["text"].to_pylist()) for batch in batches]
        empty_word = pa.array([""]).dictionary_encode()
        chunks = pa.chunked_array([empty_word, *(texts.values for texts in tokenized)])
        first, *unified = chunks.unify_dictionaries().chunks
        word_indices = [
            to_list_array(words.indices, texts.offsets)
            for words, texts in zip(unified, tokenized)
        ]
        return first.dictionary, word_indices

    def _cut(self, texts: list[str | None]) -> pa.ListArray:
        normalised = [
            self.model.normalize(t or "").replace(SPACE_MARK, " ").encode()
            for t in texts
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = self.is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_word_start[text_offsets] = True
        offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return to_list_array(
            words.dictionary_encode(), np.searchsorted(offsets, text_offsets)
        )


def _parts(block: pa.Table) -> list[pa.Table]:
    return list(rebatch_by_size(block.to_batches(), 2 * MIB))


def _order_by_bucket(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort words by hash bucket (request order) and the sorted buckets."""
    buckets = (hash_texts(words) % np.uint64(n_buckets)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


def _is_long_word(words: pa.Array) -> pa.Array:
    return pc.greater(pc.binary_length(words), LATTICE_WORD_BYTES)


def _lookup_piece_ids(requests: pa.Table, lexicon: pa.Table) -> pa.Table:
    word_lists = pc.split_pattern(requests["words"].combine_chunks(), SPACE_MARK)
    lexicon_indices = pc.index_in(
        word_lists.flatten(), lexicon["word"].combine_chunks()
    )
    ids = lexicon["ids"].combine_chunks().take(lexicon_indices)
    packed = [
        _pack_lists(ids[start:end])
        for start, end in pairwise(word_lists.offsets.to_pylist())
    ]
    return requests.select(["file", "bucket"]).append_column("ids", pa.array(packed))


def _pack_lists(id_lists: pa.ListArray) -> bytes:
    """Serialise and compress id lists; as nested arrays, short lists double the shuffle size."""
    payload = np.concatenate(
        [[len(id_lists)], get_list_lengths(id_lists), id_lists.flatten().to_numpy()]
    )
    return zstandard.compress(payload.astype("<i4").tobytes())


def _unpack_lists(packed: bytes) -> pa.ListArray:
    payload = np.frombuffer(zstandard.decompress(packed), "<i4")
    lengths, values = np.split(payload[1:], payload[:1])
    return to_list_array(values, lengths_to_offsets(lengths))


def encode_pieces(
    documents: DataFrame, model_file: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode each row's full ``text``, returning its ``doc_id`` and ``piece_ids``.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false if
    normalisation changes the text, or if the text contains U+2581, which decodes to a space.

    The ids match the model's native encoder, except that a model without byte fallback emits one
    unknown id per unknown character. Null or empty text yields no ids. Null and duplicate
    ``doc_id`` values are passed through. The fold would take quadratic time on the rare words over
    ``LATTICE_WORD_BYTES``, so these are segmented locally in the block's task on the same lattice.
    """
    spark = documents.sparkSession
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    piece_table = read_piece_table(model)
    pre_tokenizer = _PreTokenizer.of(model, piece_table)
    decoder = _Decoder(model)
    n_buckets = max(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    staging_path = HadoopPath.scratch(spark, "text-blocks")
    block_folder = TaskFolder(get_arrow_uri(staging_path))

    def stage_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, block_bytes):
            file, stream = block_folder.create(".arrows")
            options = pa.ipc.IpcWriteOptions(
                compression=pa.Codec("zstd", 3), use_threads=False
            )
            with stream, pa.ipc.new_stream(
                stream, block.schema, options=options
            ) as writer:
                writer.write_table(block)
            words, _ = pre_tokenizer.index(_parts(block))
            order, buckets = _order_by_bucket(words, n_buckets)
            buckets, sizes = np.unique(buckets, return_counts=True)
            word_lists = to_list_array(
                pc.if_else(_is_long_word(words), "", words).take(order),
                lengths_to_offsets(sizes),
            )
            columns = [
                [file] * len(buckets),
                buckets,
                pc.binary_join(word_lists, SPACE_MARK),
            ]
            yield pa.record_batch(columns, ["file", "bucket", "words"])

    def encode_block(
        response_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_responses = pa.Table.from_batches(response_batches).sort_by("bucket")
        with block_folder.open(block_responses["file"][0].as_py()) as stream:
            batches = _parts(pa.ipc.open_stream(stream).read_all())
        words, indices_by_batch = pre_tokenizer.index(batches)
        encodings = pa.concat_arrays(
            [_unpack_lists(packed) for packed in block_responses["ids"].to_pylist()]
        )
        encoding_indices = np.argsort(_order_by_bucket(words, n_buckets)[0])
        if len(long_indices := np.flatnonzero(_is_long_word(words))):
            encode_word = read_piece_table(model).best_path
            encoding_indices[long_indices] = len(encodings) + np.arange(
                len(long_indices)
            )
            long_encodings = pa.array(
                [encode_word(word) for word in words.take(long_indices).to_pylist()],
                _ID_LIST_TYPE,
            )
            encodings = pa.concat_arrays([encodings, long_encodings])
        encodings = encodings.take(encoding_indices)
        for batch, word_indices in zip(batches, indices_by_batch):
            ids = gather_and_concat(encodings, word_indices)
            round_trip = pc.equal(
                pa.array(decoder.decode(ids)), batch["text"].fill_null("")
            )
            encoded = {
                "doc_id": batch["doc_id"],
                "piece_ids": ids,
                "round_trip": round_trip,
            }
            yield from pa.table(encoded).to_batches()

    def read_requests() -> DataFrame:
        return read_manifest(staging_path).repartitionById(n_buckets, "bucket")

    texts = documents.select("doc_id", "text")
    commit_manifest(
        texts.mapInArrow(stage_blocks, "file string, bucket int, words string"),
        staging_path,
    )
    words = read_requests().select(
        "bucket", F.explode(F.split("words", SPACE_MARK)).alias("word")
    )
    lexicon = segment_words(words.filter(F.col("word") != "").distinct(), piece_table)
    responses = read_requests().groupBy("bucket").cogroup(lexicon.groupBy("bucket"))
    responses = responses.applyInArrow(
        _lookup_piece_ids, "file string, bucket int, ids binary"
    )
    schema = (
        f"{texts.drop('text').schema.toDDL()}, piece_ids array<int>, round_trip boolean"
    )
    return responses.groupBy("file").applyInArrow(encode_block, schema)


def decode_pieces(piece_ids: str | Column, model_file: str) -> Column:
    """Decode a column of piece id lists to text, matching the model's native decoder.

    A null list decodes to null, null or out-of-range ids are treated as unknown, and each invalid
    UTF-8 byte becomes U+FFFD.
    """
    decoder = _Decoder(sentencepiece.SentencePieceProcessor(model_file=model_file))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_weight(get_list_lengths(id_lists), MIB)
        texts = [
            text for row_slice in slices for text in decoder.decode(id_lists[row_slice])
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return decode(piece_ids)


class _Decoder:
    """Vectorised decoder that looks up each piece's bytes and concatenates them per id list."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self._n_pieces = model.get_piece_size()
        self._unknown_id = model.unk_id()
        surfaces = [
            _piece_to_bytes(model, piece_id) for piece_id in range(self._n_pieces)
        ]
        # The first piece of a text drops the leading space added by normalisation.
        initial_surfaces = [
            surface if model.is_byte(piece_id) else model.decode([piece_id]).encode()
            for piece_id, surface in enumerate(surfaces)
        ]
        self._is_spoken = np.array([bool(surface) for surface in surfaces])
        self._spellings = pa.array(surfaces + initial_surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids >= self._n_pieces), self._unknown_id, ids)
        offsets = lengths_to_offsets(get_list_lengths(id_lists))
        non_empty = np.flatnonzero(self._is_spoken[ids])
        first_indices = np.searchsorted(non_empty, offsets)
        ids[
            non_empty[np.unique(first_indices[first_indices < len(non_empty)])]
        ] += self._n_pieces
        joined = pc.binary_join(to_list_array(self._spellings.take(ids), offsets), b"")
        return [_decode_utf8(data) for data in joined.to_pylist()]


def _piece_to_bytes(
    model: sentencepiece.SentencePieceProcessor, piece_id: int
) -> bytes:
    if model.is_byte(piece_id):
        return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
