"""WARC record I/O for plain or gzip files. Headers are read first, so payloads can be skipped.

Each record is written as one gzip member. A member stores its own length in the ``sl`` ("skip
lengths") extra field, which other readers ignore and which lets this one seek past a payload
without decompressing it.
"""

import base64
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

MAX_HEADER_BYTES = 16 * 2**20

# A gzip header whose only extra field, "sl", holds the member's compressed and uncompressed length.
_GZIP_MAGIC = b"\x1f\x8b"
_SKIP_FIELD = b"\x0c\0sl\x08\0"
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + _SKIP_FIELD
_UINT32_PAIR = struct.Struct("<II")

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^ | $")


class MalformedWarcError(ValueError):
    """Raised when a file is malformed, truncated, or fails digest verification."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def pack(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a gzip member, percent-encoding unsafe characters in header values."""
    lines = [
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda match: f'%{ord(match[0]):02X}', value)}\r\n"
        for name, value in headers.items()
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    record = b"".join([header.encode(), block, b"\r\n\r\n"])
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=-zlib.MAX_WBITS)
    trailer = _UINT32_PAIR.pack(zlib.crc32(record), len(record))
    body = compressor.compress(record) + compressor.flush() + trailer
    length = len(_MEMBER_START) + _UINT32_PAIR.size + len(body)
    return _MEMBER_START + _UINT32_PAIR.pack(length, len(record)) + body


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw body of an HTTP message, or the entire block for other content types."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    blank_line = _BLANK_LINE.search(block)
    return block[blank_line.end() :] if blank_line else b""


class RecordReader:
    """Yields each record's headers with lowercase names; :meth:`block` reads its content block.

    Reads the byte range from ``start`` to ``end``, both of which must be record boundaries.
    """

    def __init__(self, file: BinaryIO, start: int, end: int) -> None:
        file.seek(start)
        is_gzip = file.read(2) == _GZIP_MAGIC
        file.seek(start)
        self._content = (
            _GzipMemberStream(file, end) if is_gzip else _UncompressedStream(file, end)
        )
        self._held, self._unread = b"", 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        while raw_header := self._next_head():
            version, *lines = _HEADER_FOLD.sub(
                " ", raw_header.decode(errors="replace")
            ).split("\n")
            fields = (line.partition(":") for line in lines)
            headers = {
                name.strip().lower(): value.strip(" \t\r") for name, _, value in fields
            }
            if (
                not version.startswith("WARC/")
                or not headers.get("content-length", "").isdecimal()
            ):
                raise MalformedWarcError(
                    f"not the start of a record: {raw_header[:60]!r}"
                )
            self._unread = int(headers["content-length"])
            yield headers

    def block(self) -> bytes:
        """Read the current record's content block. If this is not called, the block is skipped."""
        parts = [self._held[: self._unread]]
        remaining = self._unread - len(self._held)
        self._held, self._unread = self._held[self._unread :], 0
        while remaining > 0:
            parts.append(self._content.read(remaining) or _raise_truncated())
            remaining -= len(parts[-1])
        return b"".join(parts)

    def _next_head(self) -> bytes:
        if self._unread > len(self._held):
            self._content.skip(self._unread - len(self._held))
        buf = self._held[self._unread :].lstrip(b"\r\n")
        while not (blank_line := _BLANK_LINE.search(buf)):
            if len(buf) > MAX_HEADER_BYTES or not (
                chunk := self._content.read(len(buf) + 640)
            ):
                return _raise_truncated() if buf else b""
            buf = (buf + chunk).lstrip(b"\r\n")
        self._held = buf[blank_line.end() :]
        return buf[: blank_line.start()]


class _UncompressedStream:
    def __init__(self, file: BinaryIO, end: int) -> None:
        self._file, self._end = file, end

    def read(self, max_bytes: int) -> bytes:
        return self._file.read(min(max_bytes, self._end - self._file.tell()))

    def skip(self, n_bytes: int) -> None:
        if self._file.tell() + n_bytes > self._end:
            _raise_truncated()
        self._file.seek(n_bytes, io.SEEK_CUR)


class _GzipMemberStream:
    """A stream over consecutive gzip members that decompresses on demand."""

    def __init__(self, file: BinaryIO, end: int) -> None:
        self._file = file
        self._end = end
        self._position = file.tell()
        self._inflater = None
        self._member_end = self._content_left = 0

    def read(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            self._file.seek(self._position)
            compressed = self._file.read(min(max_bytes, 2**20) + 64)
            try:
                content = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise MalformedWarcError(str(error)) from error
            member_eof = self._inflater.eof
            unused = (
                self._inflater.unused_data
                if member_eof
                else self._inflater.unconsumed_tail
            )
            self._position += len(compressed) - len(unused)
            self._content_left -= len(content)
            if member_eof:
                self._inflater = None
            if content:
                return content
            if not compressed and not member_eof:
                _raise_truncated()
        return b""

    def skip(self, n_bytes: int) -> None:
        # Only two line breaks follow a record's block, so it is safe to seek to the member's end.
        if (
            self._inflater
            and self._member_end
            and 0 <= self._content_left - n_bytes <= 4
        ):
            self._inflater, self._position, n_bytes = None, self._member_end, 0
        while n_bytes:
            n_bytes -= len(self.read(min(n_bytes, 2**20)) or _raise_truncated())

    def _open_member(self) -> bool:
        if self._position > self._end:
            _raise_truncated()
        if self._position == self._end:
            return False
        self._file.seek(self._position)
        header = self._file.read(len(_MEMBER_START) + _UINT32_PAIR.size)
        self._inflater, self._member_end = zlib.decompressobj(16 + zlib.MAX_WBITS), 0
        if header[10:-8] == _SKIP_FIELD and header[3] & 4:
            length, self._content_left = _UINT32_PAIR.unpack(header[-8:])
            self._member_end = self._position + length
        return True


def _raise_truncated() -> bytes:
    raise MalformedWarcError("a record is cut short")
