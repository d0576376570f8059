"""Read and write token id files in Zstandard's seekable format, with one frame per document.

    frame of document 1 | ... | frame of document n | skippable frame: metadata | seek table

The seek table stores each frame's compressed size, uncompressed size and the low 32 bits of its
content's XXH64 hash. The JSON metadata stores the token id width in bytes and the document ids in
frame order. Standard Zstandard tools skip both and decompress the token ids as a single array of
little-endian unsigned integers.
"""

from __future__ import annotations

import json
import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from airshed.llm.batches import lengths_to_offsets

# Magic numbers, flags and struct layouts defined by the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEAD, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEAD_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEAD, _ENTRY, _FOOTER)
)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEAD, magic, len(content)) + content


class SeekableWriter:
    """Appends documents to a stream. Call ``close`` to finalise the file."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 1) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write a document's token ids as a separate frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def close(self) -> None:
        """Write the metadata and seek table, then close the stream."""
        metadata = json.dumps({"id_bytes": self._id_bytes, "doc_ids": self.doc_ids})
        self._write(_build_skippable_frame(_SKIPPABLE_MAGIC, metadata.encode()), b"")
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )
        self._stream.close()

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Loads a file's seek table and metadata up front, then reads frames on demand.

    ``doc_ids`` and ``starts`` hold each frame's document id and token offset within the file.
    Raises ``ValueError`` if the file is corrupt.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        file_size = stream.seek(0, os.SEEK_END)
        footer = self._read(max(0, file_size - _FOOTER_BYTES), file_size).rjust(
            _FOOTER_BYTES
        )
        n_frames, descriptor, magic = struct.unpack(_FOOTER, footer)
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table")
        table_end = file_size - _FOOTER_BYTES
        entries = np.frombuffer(
            self._read(table_end - n_frames * _ENTRY_BYTES, table_end), "<u4"
        )
        compressed_sizes, uncompressed_sizes, self._checksums = entries.reshape(-1, 3).T
        self._offsets = lengths_to_offsets(compressed_sizes).tolist()
        metadata = json.loads(
            self._read(self._offsets[-2] + _HEAD_BYTES, self._offsets[-1])
        )
        self._dtype = f"<u{metadata['id_bytes']}"
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids: list[int | None] = metadata["doc_ids"]
        self.starts = (
            lengths_to_offsets(uncompressed_sizes[:-1]) // metadata["id_bytes"]
        )

    def ids(self, frame_index: int) -> np.ndarray:
        """Return a frame's token ids, verified against the checksum in the seek table."""
        try:
            content = self._decompressor.decompress(
                self._read(*self._offsets[frame_index : frame_index + 2])
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame_index} is damaged") from error
        if _checksum(content) != self._checksums[frame_index]:
            raise ValueError(f"frame {frame_index} is damaged")
        return np.frombuffer(content, self._dtype)

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
