"""The WARC file format (ISO 28500): parsing records from a stream and gzipping each separately."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_COPY_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


class GzipMember(NamedTuple):
    """The byte range of a record's gzip member in its file, and the record's header fields."""

    offset: int
    length: int
    fields: dict[str, str]


def rewrite_records(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[GzipMember]:
    """Copy each record of the decompressed ``source``, byte for byte, into its own gzip member.

    Blocks are copied in chunks, so memory use does not depend on the size of a file or a record.
    Raises ``ValueError`` if a record is truncated or is not valid WARC.
    """
    offset = 0
    while header := _read_header(source):
        fields = parse_fields(header)
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        length = target.write(compressor.compress(header))
        remaining = int(fields.get("content-length", 0))
        while remaining > 0 and (
            chunk := source.read(min(remaining, _COPY_CHUNK_BYTES))
        ):
            length = length + target.write(compressor.compress(chunk))
            remaining = remaining - len(chunk)
        if remaining or source.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"record {fields.get('warc-record-id')} is not as long as it says"
            )
        length += target.write(compressor.compress(RECORD_END) + compressor.flush())
        yield GzipMember(offset, length, fields)
        offset += length


def parse_member(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzipped record into its header fields and payload, stripping any HTTP headers."""
    header, _, body = zlib.decompress(member, GZIP_WBITS).partition(RECORD_END)
    fields = parse_fields(header)
    block = body[: -len(RECORD_END)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(RECORD_END)[2] if is_http else block


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a record's header into fields keyed by lower-cased name, joining folded lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in fields}


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its closing blank line. Returns empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        continue
    header = bytearray(line)
    if header and not header.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {bytes(header[:40])!r}")
    while header and line != b"\r\n":
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        if not line:
            raise ValueError("a record's header does not end")
        header += line
    return bytes(header)
