"""Serialize and parse WARC 1.1 records. Headers are parsed first so that payloads can be skipped."""

import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" extra field that several crawlers write: the member's compressed and uncompressed sizes.
MEMBER_HEADER_STRUCT = struct.Struct("<10s2x4sII")
MEMBER_START = GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff"
SIZE_FIELD = b"sl\x08\0"
MAX_HEADER_BYTES = 1 << 20
READ_BYTES = 1 << 16
MEMBER_START_PATTERN = re.compile(GZIP_MAGIC + b"\x08")
# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 65_535

Headers = dict[str, str]


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def serialize_record(headers: Headers, block: bytes, level: int) -> bytes:
    """Serialize one record as a gzip member. Line breaks in header values are percent-encoded."""
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    ]
    record = (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        MEMBER_START
        + struct.pack(
            "<H4sII", 12, SIZE_FIELD, MEMBER_HEADER_STRUCT.size + len(body), len(record)
        )
        + body
    )


def read_records(
    file: BinaryIO, start: int, end: int, should_read_block: Callable[[Headers], bool]
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield ``(headers, block)`` for each record from offset ``start`` to ``end``, with header names lowercased.

    The file may be uncompressed, gzipped as a whole or gzipped per record. A block rejected by ``should_read_block``
    is returned as ``None`` and skipped with a seek, unless it is in a gzip member of unknown length.
    """
    file.seek(start)
    while (position := file.tell()) < end:
        header_bytes = file.read(MEMBER_HEADER_STRUCT.size)
        file.seek(position)
        stream = (
            io.BufferedReader(_GzipMemberReader(file), 1024)
            if header_bytes.startswith(GZIP_MAGIC)
            else file
        )
        compressed_size, uncompressed_size = _parse_member_sizes(header_bytes)
        while (stream is not file or file.tell() < end) and (
            headers := _read_headers(stream)
        ):
            length = int(headers["content-length"])
            needs_block = should_read_block(headers)
            if not needs_block and uncompressed_size == stream.tell() + length + 4:
                _skip_bytes(file, position + compressed_size - file.tell())
                yield headers, None
                break
            yield headers, (
                _read_exactly(stream, length)
                if needs_block
                else _skip_bytes(stream, length)
            )


def align_range(file: io.BufferedReader, start: int, end: int) -> tuple[int, int]:
    """Advance both offsets to gzip member boundaries, so adjacent ranges read each record exactly once.

    A file that is uncompressed or gzipped as a whole is assigned entirely to the range starting at offset 0.
    """
    size = file.seek(0, io.SEEK_END)
    file.seek(0)
    if file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        return (size if start else 0), size
    aligned_start = _find_next_member(file, start, end) if start else 0
    return aligned_start, (
        _find_next_member(file, end, size) if aligned_start < end else end
    )


def split_http(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's status code (``None`` unless it is a response) and its raw, undecoded body."""
    message = io.BytesIO(block)
    protocol, _, rest = message.readline().partition(b" ")
    while message.readline().strip():
        pass
    return (
        int(rest[:3]) if protocol.startswith(b"HTTP/") and rest[:3].isdigit() else None
    ), message.read()


class _GzipMemberReader(io.RawIOBase):
    """Stream that decompresses one gzip member. At EOF, the underlying file is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(len(buffer) + 64, READ_BYTES)
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise CorruptArchiveError("The file ends inside a gzip member.")
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _find_next_member(file: io.BufferedReader, start: int, end: int) -> int:
    """Return the offset of the first gzip member starting in the range, or ``end`` if there is none."""
    for offset in range(start, end, READ_BYTES):
        file.seek(offset)
        for match in MEMBER_START_PATTERN.finditer(
            file.read(min(READ_BYTES, end - offset) + len(GZIP_MAGIC))
        ):
            if _is_member_start(file, offset + match.start()):
                return offset + match.start()
    return end


def _is_member_start(file: io.BufferedReader, offset: int) -> bool:
    """Check that consecutive valid gzip members run from ``offset`` to EOF, or for more than one stored block.

    This rejects gzip archives nested in a payload, whose bytes cannot appear verbatim for longer than a stored block.
    """
    file.seek(offset)
    try:
        while file.tell() - offset <= STORED_BLOCK_BYTES and file.peek(1):
            member = _GzipMemberReader(file)
            while member.read(READ_BYTES):
                pass
    except CorruptArchiveError:
        return False
    return True


def _parse_member_sizes(header_bytes: bytes) -> tuple[int | None, int | None]:
    if len(header_bytes) == MEMBER_HEADER_STRUCT.size:
        fixed_header, subfield_header, compressed_size, uncompressed_size = (
            MEMBER_HEADER_STRUCT.unpack(header_bytes)
        )
        if fixed_header[:4] == MEMBER_START[:4] and subfield_header == SIZE_FIELD:
            return compressed_size, uncompressed_size
    return None, None


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (line := stream.readline(MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("A record does not begin with a WARC version.")
    headers, name = {}, ""
    while (
        line := stream.readline(MAX_HEADER_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record has no Content-Length.")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise CorruptArchiveError("The file ends inside a record.")
    return data


def _skip_bytes(stream: BinaryIO, length: int) -> None:
    if stream.seekable():
        stream.seek(length - 1, io.SEEK_CUR)
        length = 1
    for bytes_read in range(0, length, READ_BYTES):
        _read_exactly(stream, min(READ_BYTES, length - bytes_read))
