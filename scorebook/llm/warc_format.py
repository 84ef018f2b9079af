"""Read and write WARC 1.1 records in chunks, without buffering entire payloads in memory."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

_VERSION_LINE = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when a stream cannot be parsed as WARC records."""


CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


class RecordHeader(NamedTuple):
    """A record's headers and payload metadata. ``fields`` holds the WARC header lines, except ``Content-Length``."""

    fields: str
    http_head: bytes
    payload_bytes: int
    payload_digest: str


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative payload length and digest up to and including it.

    Every record has at least one chunk. The ``last`` chunk also carries the remaining :class:`RecordHeader` fields.
    """

    record_id: str | None
    chunk_no: int
    last: bool
    data: bytes | None
    payload_bytes: int
    payload_digest: str
    fields: str | None
    http_head: bytes | None


def encode_record(
    header: RecordHeader, chunks: Iterable[bytes], compression_level: int
) -> Iterator[bytes]:
    """Yield a record as a separate gzip member, raising if the payload length or digest does not match the header."""
    compressor = zlib.compressobj(compression_level, wbits=31)
    digest = hashlib.sha1()
    size = 0
    length_line = (
        f"Content-Length: {len(header.http_head) + header.payload_bytes}\r\n\r\n"
    )
    yield compressor.compress(
        _VERSION_LINE + (header.fields + length_line).encode() + header.http_head
    )
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
        yield compressor.compress(chunk)
    if (size, _digest_to_base32(digest)) != (
        header.payload_bytes,
        header.payload_digest,
    ):
        raise ValueError(
            f"the chunks of record {_get_header_field(header.fields, 'WARC-Record-ID')} do not make up its payload"
        )
    yield compressor.compress(_RECORD_END) + compressor.flush()


def decode_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of all records in a decompressed stream. HTTP headers are excluded from the payload."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
        header = _read_header(stream, _MAX_HEADER_BYTES).decode(errors="replace")
        length = _get_header_field(header, "Content-Length") or ""
        record_id = _get_header_field(header, "WARC-Record-ID")
        if not re.fullmatch("[0-9]{1,18}", length):
            raise CorruptArchiveError(
                f"record {record_id} has no usable Content-Length"
            )
        is_http = (
            (_get_header_field(header, "Content-Type") or "")
            .lower()
            .startswith("application/http")
        )
        http_header = (
            _read_header(stream, min(int(length), _MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        fields = re.sub(r"(?im)^(content-length:.*|\r?)\n", "", header)
        yield from _read_payload(
            stream,
            int(length) - len(http_header),
            chunk_bytes,
            record_id,
            fields,
            http_header,
        )


def _read_payload(
    stream: BinaryIO,
    size: int,
    chunk_bytes: int,
    record_id: str | None,
    fields: str,
    http_header: bytes,
) -> Iterator[Chunk]:
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        data = stream.read(read_size)
        digest.update(data)
        bytes_read += len(data)
        if len(data) < read_size or (
            bytes_read == size and stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise CorruptArchiveError(
                f"record {record_id} does not end where its Content-Length says"
            )
        if bytes_read == size:
            yield Chunk(
                record_id,
                chunk_no,
                True,
                data,
                bytes_read,
                _digest_to_base32(digest),
                fields,
                http_header,
            )
            return
        yield Chunk(
            record_id,
            chunk_no,
            False,
            data,
            bytes_read,
            _digest_to_base32(digest),
            None,
            None,
        )


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _get_header_field(header: str, name: str) -> str | None:
    match = re.search(rf"(?im)^{name}:(.*)", header)
    return match and match[1].strip()


def _digest_to_base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()
