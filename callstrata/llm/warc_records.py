"""Serialise and parse individual WARC records (ISO 28500), stored uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAGIC_BYTES = 10
MAX_HEADER_BYTES = 2**20

_READ_BYTES = 2**13
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def render_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise a record, omitting null header ``fields`` and percent-encoding line breaks in header values."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    ).encode()
    if len(header) > MAX_HEADER_BYTES - _READ_BYTES:
        raise ValueError(
            f"a record's header has {len(header)} bytes, which is more than readers accept"
        )
    record = b"%b\r\nContent-Length: %d%b%b%b" % (
        header,
        len(block),
        RECORD_END,
        block,
        RECORD_END,
    )
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an uncompressed record into header fields, keyed by lowercase name, and a payload without HTTP headers."""
    header, _, block = record[: -len(RECORD_END)].partition(RECORD_END)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(RECORD_END)[2] if is_http else block


class SplitReader:
    """Reads the records that start in a byte range of an archive, including those that extend past its end."""

    def __init__(self, file: BinaryIO, size: int, start: int, stop: int):
        self._file = file
        self._size = size
        self._start = start
        self._stop = stop
        self._buffer = b""
        self._gzipped = bool(GZIP_MAGIC.match(self._read(0, MAGIC_BYTES)))
        self._buffer = self._read(start, stop - start + _READ_BYTES)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of every candidate record, including any embedded in a payload."""
        magic, find_end = (
            (GZIP_MAGIC, self._member_end)
            if self._gzipped
            else (PLAIN_MAGIC, self._plain_end)
        )
        for match in magic.finditer(self._buffer):
            offset = self._start + match.start()
            if offset < self._stop and (successor := find_end(offset)):
                yield offset, successor

    def record(self, offset: int, successor: int) -> bytes:
        """Return the uncompressed bytes of a candidate record."""
        raw_bytes = self._read(offset, successor - offset)
        record = (
            zlib.decompress(raw_bytes, _GZIP_FORMAT) if self._gzipped else raw_bytes
        )
        if _parse_record_length(record) != len(record):
            raise ValueError(
                f"the gzip member at byte {offset} does not hold exactly one record"
            )
        return record

    def _plain_end(self, offset: int) -> int | None:
        length = _parse_record_length(
            self._read(offset, _READ_BYTES)
        ) or _parse_record_length(self._read(offset, MAX_HEADER_BYTES))
        has_terminator = (
            length
            and self._read(offset + length - len(RECORD_END), len(RECORD_END))
            == RECORD_END
        )
        return offset + length if has_terminator else None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        prefix = b""
        while not decompressor.eof and (chunk := self._read(offset, _READ_BYTES)):
            try:
                prefix = (prefix + decompressor.decompress(chunk)[:MAGIC_BYTES])[
                    :MAGIC_BYTES
                ]
            except zlib.error:
                return None
            offset += len(chunk)
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and PLAIN_MAGIC.match(prefix)
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        buffer_offset = offset - self._start
        if length <= 0:
            return b""
        if 0 <= buffer_offset <= len(self._buffer) - length:
            return self._buffer[buffer_offset : buffer_offset + length]
        self._file.seek(offset)
        return self._file.read(length)


def _parse_record_length(prefix: bytes) -> int | None:
    """Return the total record length from the header at the start of ``prefix``, or None if it is incomplete."""
    header_end = prefix.find(RECORD_END) + len(RECORD_END)
    length_match = _CONTENT_LENGTH.search(prefix, 0, header_end)
    return length_match and header_end + int(length_match[1]) + len(RECORD_END)
