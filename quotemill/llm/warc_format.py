"""Parsing and serialization of WARC records (ISO 28500), uncompressed or gzipped.

Each compressed record is written as a separate gzip member with the skip-length field ``sl``, which
lets a reader skip the record after decompressing only its header.
"""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from itertools import islice
from typing import BinaryIO, NamedTuple

_RECORD_TERMINATOR = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header: deflate with FEXTRA set; then, after MTIME, XFL and OS, one 8-byte "sl" subfield.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_HEAD, _TAIL = "<4s6x6sII", "<II"
_HEAD_BYTES, _TAIL_BYTES = map(struct.calcsize, (_HEAD, _TAIL))
_INFLATE_STEP = 512
_SEARCH_STEP = 1 << 18


class WarcError(ValueError):
    """Raised when a file contains truncated or malformed records."""


CORRUPTION_ERRORS = (WarcError, gzip.BadGzipFile, EOFError, zlib.error)


class Record(NamedTuple):
    """A record's headers, keyed by lowercase name, and a function that lazily reads its block."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one record. Line breaks in header values are percent-encoded."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        f"{k}: {v}".replace("\r", "%0D").replace("\n", "%0A") for k, v in fields.items()
    )
    record = b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _RECORD_TERMINATOR,
            block,
            _RECORD_TERMINATOR,
        ]
    )
    if not compress:
        return record
    compressed = zlib.compress(record, wbits=-zlib.MAX_WBITS)
    size = _HEAD_BYTES + len(compressed) + _TAIL_BYTES
    gzip_header = struct.pack(_HEAD, _MEMBER_START, _SKIP_FIELD, size, len(record))
    return (
        gzip_header + compressed + struct.pack(_TAIL, zlib.crc32(record), len(record))
    )


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield records from a seekable file. A block is skipped unless read before the next record.

    Skipping is just a seek for uncompressed files and members with a skip length. Other gzip files
    must be decompressed to find the next record, but skipped blocks are never kept in memory.
    """
    while prefix := file.read(_HEAD_BYTES):
        start = file.seek(-len(prefix), io.SEEK_CUR)
        signature, extra_field, size, _ = struct.unpack(
            _HEAD, prefix.ljust(_HEAD_BYTES)
        )
        if (signature, extra_field) != (_MEMBER_START, _SKIP_FIELD) or size <= len(
            prefix
        ):
            is_gzip = prefix.startswith(_GZIP_MAGIC)
            yield from _read_sequential_records(
                gzip.GzipFile(fileobj=file) if is_gzip else file
            )
            return
        member = io.BufferedReader(_GzipMember(file, size), _INFLATE_STEP)
        if headers := _read_headers(member):
            yield Record(headers, lambda: _read_block(member, headers, to_end=True))
        file.seek(start + size - 1)
        if not file.read(1):
            raise WarcError("the last record is cut off")


def read_range(file: io.BufferedReader, start: int, end: int) -> Iterator[Record]:
    """Yield the records in a byte range. Adjacent ranges cover each record exactly once.

    Both boundaries advance to the next apparent record start. An archive nested inside a payload
    can cause a false match. The preceding range then ends mid-record and fails, so an incorrect
    boundary is always detected.
    """
    size = file.seek(0, io.SEEK_END)
    first_offset = _find_record(file, start, end) if start else 0
    if first_offset is not None:
        file_slice = _FileSlice(
            file, first_offset, _find_record(file, end, size) or size
        )
        yield from read_records(io.BufferedReader(file_slice, _SEARCH_STEP))


def _find_record(file: io.BufferedReader, start: int, end: int) -> int | None:
    """Return the offset of the first record whose marker starts in ``[start, end)``, or None."""
    file.seek(0)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    marker, prefix_len = (
        (_GZIP_MAGIC, 0)
        if is_gzip
        else (_RECORD_TERMINATOR + b"WARC/", len(_RECORD_TERMINATOR))
    )
    for offset in range(start, end, _SEARCH_STEP):
        file.seek(offset)
        data = file.read(min(_SEARCH_STEP, end - offset) + len(marker) - 1)
        match_pos = -1
        while (match_pos := data.find(marker, match_pos + 1)) >= 0:
            record_offset = file.seek(offset + match_pos + prefix_len)
            with suppress(*CORRUPTION_ERRORS):
                if list(islice(read_records(file), 2)):
                    return record_offset
    return None


def _read_sequential_records(stream: BinaryIO) -> Iterator[Record]:
    while headers := _read_headers(stream):
        start = stream.tell()
        yield Record(headers, lambda: _read_block(stream, headers))
        if stream.tell() == start:
            stream.seek(int(headers["content-length"]), io.SEEK_CUR)
            _check_terminator(stream.read(len(_RECORD_TERMINATOR)))


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Return the next record's headers, or None at EOF. Duplicate fields keep the last value."""
    while (version := stream.readline(16)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise WarcError(f"a record starts with {version!r}")
    headers = {}
    name = ""
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise WarcError("a header is cut off or too long")
        remaining_bytes -= len(line)
        if name and line[0] in b" \t":
            headers[name] += " " + line.strip().decode(errors="replace")
        else:
            field, _, value = line.partition(b":")
            name = field.strip().lower().decode(errors="replace")
            headers[name] = value.strip().decode(errors="replace")
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("a record has no valid Content-Length")
    return headers


def _read_block(
    stream: BinaryIO, headers: dict[str, str], to_end: bool = False
) -> bytes:
    """Read a record's block. ``to_end`` consumes the whole gzip member to verify its checksum."""
    block = stream.read(int(headers["content-length"]))
    _check_terminator(stream.read(-1 if to_end else len(_RECORD_TERMINATOR)))
    return block


def _check_terminator(end: bytes) -> None:
    if end != _RECORD_TERMINATOR:
        raise WarcError("a record does not end where its Content-Length says")


class _FileSlice(io.RawIOBase):
    """A seekable, read-only view of a byte range of a file."""

    def __init__(self, file: io.BufferedReader, start: int, end: int):
        self._file = file
        self._start = start
        self._size = end - start
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = offset + (0, self._place, self._size)[whence]
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        if self._place >= self._size:
            return 0
        self._file.seek(self._start + self._place)
        bytes_read = self._file.readinto(memoryview(buffer)[: self._size - self._place])
        self._place += bytes_read
        return bytes_read


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._unread = file, size
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            if not (compressed := self._inflater.unconsumed_tail):
                compressed = self._file.read(min(self._unread, len(buffer)))
                self._unread -= len(compressed)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not (decompressed or compressed):
                raise WarcError("a gzip member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
