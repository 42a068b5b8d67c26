"""WARC 1.1 record serialisation, with framing as specified in "Zstandard Compression for WARC Files 1.0".

A file starts with a skippable frame containing its dictionary. Each record is compressed as a separate frame, so
random access needs only the record's offset and that dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

import zstandard

# Magic numbers. All sixteen values that match EXTENSION_MAGIC except for the last hex digit mark skippable frames.
DICTIONARY_MAGIC = 0x184D2A5D
EXTENSION_MAGIC = 0x184D2A50
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SKIPPABLE_HEADER_FORMAT = "<II"
_READ_CHUNK_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A parsed record, with the offset and compressed size of its frame."""

    offset: int
    compressed_bytes: int
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    """Return a page's record id. It is deterministic, so a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record without the payload if it duplicates page ``original_id``."""
    digest = payload_digest(payload)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return _serialize_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original_id, digest),
    }
    return _serialize_record(
        headers | revisit_headers | {"WARC-Refers-To-Date": date}, http_head.encode()
    )


def train_dictionary(
    records: Sequence[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on ``records``, scaling its size with theirs to limit the overhead."""
    samples = [
        record[start : start + (1 << 14)]
        for record in records
        for start in range(0, len(record), 1 << 14)
    ]
    size = min(max_bytes, max(1024, sum(map(len, samples)) // 32))
    # Training fails with too few samples, as in a file with few records, so repeat them to get at least 16.
    samples *= -(-16 // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, f=18, split_point=1.0, level=level
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of a file."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(content)) + content
    )


def build_extension_header(n_bytes: int) -> bytes:
    """Build a skippable frame header that makes readers ignore the next ``n_bytes``."""
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, EXTENSION_MAGIC, n_bytes)


def read_records(archive: bytes | memoryview) -> Iterator[WarcRecord]:
    """Yield a file's records with lower-case header names. Raise ``ValueError`` if it is corrupt or truncated."""
    data = memoryview(archive)
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        while offset < len(data):
            magic, length = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, data, offset)
            if magic & ~0xF != EXTENSION_MAGIC:
                raw, end = _decompress_frame(decompressor, data, offset)
                yield WarcRecord(offset, end - offset, *_parse_record(raw))
            elif (
                end := offset + struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + length
            ) > len(data):
                raise EOFError("the file ends inside a frame")
            elif magic == DICTIONARY_MAGIC:
                content = bytes(data[end - length : end])
                content = (
                    zstandard.decompress(content)
                    if content.startswith(zstandard.FRAME_HEADER)
                    else content
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            offset = end
    except (EOFError, struct.error, zstandard.ZstdError) as error:
        raise ValueError(f"the archive is damaged at byte {offset}: {error}") from error


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            b"\r\n\r\n",
        ]
    )


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview, offset: int
) -> tuple[bytes, int]:
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        if not (chunk := data[offset : offset + _READ_CHUNK_BYTES]):
            raise EOFError("the file ends inside a frame")
        parts.append(stream.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)


def _parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or headers.get("content-length") != str(
        len(body) - 4
    ):
        raise EOFError("the frame is not one whole record")
    return headers, body[:-4]
