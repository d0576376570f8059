"""Serialization and parsing of WARC 1.1 page records and ``.warc.zst`` files.

Following the IIPC Zstandard convention, each file starts with a skippable frame containing a
dictionary, and each record is compressed as a separate frame using that dictionary. This allows
random access to any record by offset while storing shared markup only once.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, BinaryIO
from urllib.parse import quote

import zstandard

# Constants defined by the WARC standard and its Zstandard convention.
VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_FRAME_HEADER_FORMAT = "<II"
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"

_DICTIONARY_BYTES = range(1024, 112_641)
_MIN_TRAINING_SAMPLES = 16


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialize_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    encoded_headers = f"{''.join(lines)}Content-Length: {len(block)}".encode()
    return b"".join([VERSION_LINE, encoded_headers, _BLANK_LINE, block, _BLANK_LINE])


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record (HTTP headers only) if ``refers_to`` is set."""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if refers_to is None:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def begin_archive(
    stream: BinaryIO, records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Train a dictionary on ``records``, write its frame, and return a compressor that uses it."""
    # Dictionary training fails with too few samples, so repeat the records for small archives.
    samples = list(records) * -(-_MIN_TRAINING_SAMPLES // len(records))
    dict_size = min(
        max(sum(map(len, records)) // 50, _DICTIONARY_BYTES[0]), _DICTIONARY_BYTES[-1]
    )
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, level=level, split_point=1.0
    )
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )
    return zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def open_archive(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Read the dictionary frame and return a decompressor for the remaining frames."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, stream.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = stream.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield an archive's records, raising ``ValueError`` on a payload length or digest mismatch."""
    decompressed = open_archive(stream).stream_reader(
        stream, 1 << 20, read_across_frames=True
    )
    reader = io.BufferedReader(decompressed, 1 << 18)
    while first_line := reader.readline():
        headers = _read_headers(reader)
        block = io.BytesIO(reader.read(int(headers["content-length"])))
        if first_line != VERSION_LINE or reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a record is cut short or malformed")
        payload_bytes = int(_read_headers(block)["content-length"])
        payload = block.read()
        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
        is_response = headers["warc-type"] == "response"
        is_intact = (
            len(payload) == payload_bytes and hashlib.sha1(payload).digest() == digest
        )
        if is_response and not is_intact:
            raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
        page_id = headers.get("page-id")
        refers_to = headers.get("refers-to-page-id")
        yield {
            "page_id": page_id and int(page_id),
            "payload_bytes": payload_bytes,
            "payload_digest": digest.hex(),
            "record_type": headers["warc-type"],
            "refers_to": refers_to and int(refers_to),
            "url": (
                None
                if headers["warc-target-uri"] == _PLACEHOLDER_URL
                else headers["warc-target-uri"]
            ),
            "payload": payload if is_response else None,
        }
