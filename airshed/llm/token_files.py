"""Read and write a tokenised corpus as seekable Zstandard files, sorted by document id."""

from __future__ import annotations

import math
import os
from collections.abc import Collection, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.llm.batches import (
    MIB,
    to_list_array,
    lengths_to_offsets,
    gather_and_concat,
    slice_by_weight,
    rebatch_by_size,
)
from airshed.llm.files import (
    TaskFolder,
    commit_manifest,
    read_manifest,
    repartition_by_file,
)
from airshed.llm.seekable import SeekableReader, SeekableWriter
from airshed.operators.ranking import with_exclusive_prefix_sum
from airshed.storage.lake import HadoopPath
from airshed.storage.raw_files import get_arrow_uri
from airshed.storage.tables import Workspace

FILE_TOKENS = 1 << 26
TASK_TEXT_BYTES = 256 * MIB

_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_tokens long"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 256


class _TextEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        token_lists = (
            encode([text.as_py()], add_special_tokens=False)[0].ids for text in texts
        )
        return pa.array(
            [np.array(token_ids, np.int32) for token_ids in token_lists],
            _TOKEN_IDS_TYPE,
        )


class _CachingWordEncoder(_TextEncoder):
    """Tokenises only uncached words, and clears the cache when it exceeds its size limit."""

    _words = pa.array([], pa.string())
    _ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._words, self._ids = self._words[:0], self._ids[:0]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        # Probe the batch's distinct words with the much larger cache to keep the hash table small.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        word_batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._encode_words, word_batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return gather_and_concat(
            self._ids.take(cache_indices),
            to_list_array(dict_encoded.indices, words.offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        encoded = encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoded.ids, np.int32), lengths_to_offsets(lengths)
        )


def write_token_files(
    documents: DataFrame,
    folder: HadoopPath,
    tokenizer_file: str,
    eos_id: int,
    word_by_word: bool = False,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``eos_id``, and write the ids in ``doc_id`` order.

    Returns the folder's new manifest: each ``file``, its document id range, its ``n_tokens`` and
    its token offset in the corpus (``start``). File names sort in corpus order. Token ids use two
    bytes if they all fit, otherwise four. Null or empty text is encoded as just ``eos_id``, and a
    null ``doc_id`` sorts first. Rows with duplicate ids are all written, ordered by text hash.
    Empty input produces no files.

    ``word_by_word`` is several times faster and gives the same ids if the tokenizer splits on
    whitespace and discards it. Do not enable it for other tokenizers, such as byte-level BPE.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_bytes = 2 if max_token_id < 1 << 16 else 4
    target = TaskFolder(get_arrow_uri(folder))

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encoder = None
        for batch in rebatch_by_size(batches, 4 * MIB):
            encoder = encoder or (
                _CachingWordEncoder if word_by_word else _TextEncoder
            )(tokenizer_json)
            token_lists = encoder.encode(batch["text"].combine_chunks())
            token_arrays = np.split(
                token_lists.values.to_numpy(), token_lists.offsets.to_numpy()[1:-1]
            )
            yield from zip(
                batch["doc_id"].to_pylist(),
                (np.append(token_ids, eos_id) for token_ids in token_arrays),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_docs = encode_documents(batches)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_doc in enumerate(encoded_docs):
            file_name, stream = target.create(
                ".ids.zst", f"{partition_id:07}-{file_index:05}-"
            )
            writer = SeekableWriter(stream, id_bytes)
            writer.add(*first_doc)
            while writer.n_tokens < file_tokens and (
                next_doc := next(encoded_docs, None)
            ):
                writer.add(*next_doc)
            writer.close()
            file_stats = (writer.doc_ids[0], writer.doc_ids[-1], writer.n_tokens)
            columns = [
                [file_name],
                *(pa.array([stat], pa.int64()) for stat in file_stats),
            ]
            yield pa.record_batch(
                columns, ["file", "first_doc_id", "last_doc_id", "n_tokens"]
            )

    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Larger tasks have a higher word cache hit rate, so set the partition count explicitly.
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / TASK_TEXT_BYTES)
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    files = sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    with Workspace(spark, "token-files") as workspace:
        manifest = with_exclusive_prefix_sum(
            workspace.keep(files), [F.col("file")], F.col("n_tokens"), "start"
        )
        return commit_manifest(manifest, folder)


def read_token_files(
    folder: HadoopPath, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or just those in ``doc_ids``, decompressing only the frames needed.

    Returns ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids`` as
    little-endian unsigned 32-bit integers. A checksum mismatch in a frame fails the job.
    """
    source = TaskFolder(get_arrow_uri(folder))
    requested_ids = None if doc_ids is None else frozenset(doc_ids)

    def read_file(file_name: str, start: int) -> Iterator[pa.RecordBatch]:
        with source.open(file_name) as stream:
            reader = SeekableReader(stream)
            selected_frames = np.flatnonzero(
                [
                    requested_ids is None or doc_id in requested_ids
                    for doc_id in reader.doc_ids
                ]
            )
            lengths = np.diff(reader.starts)
            for frames in (
                selected_frames[batch_slice]
                for batch_slice in slice_by_weight(lengths[selected_frames], 2 * MIB)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            [reader.doc_ids[frame] for frame in frames], pa.int64()
                        ),
                        "start": start + reader.starts[frames],
                        "n_tokens": lengths[frames],
                        "ids": [
                            reader.ids(frame).astype("<u4").tobytes()
                            for frame in frames
                        ],
                    }
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield from read_file(entry["file"], entry["start"])

    manifest = read_manifest(folder)
    if requested_ids is not None:
        requested_ids_col = F.lit(sorted(requested_ids)).cast("array<long>")
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        manifest = manifest.filter(
            F.exists(
                requested_ids_col,
                lambda doc_id: doc_id.between(F.coalesce(first_id, doc_id), last_id),
            )
        )
    repartitioned = repartition_by_file(manifest.select("file", "start"), folder)
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
