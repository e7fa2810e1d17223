"""Encode and parse WARC records, either uncompressed or as one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", holding the member's compressed and uncompressed sizes.
_SIZED_HEADER_FORMAT = "<4s6s6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER_FORMAT)
_GZIP_FEXTRA_PREFIX = _GZIP_MAGIC + b"\x08\x04"
_GZIP_MTIME_XFL_OS = b"\0\0\0\0\0\xff"
_GZIP_SIZES_FIELD_HEADER = b"\x0c\0sl\x08\0"
_HEADER_READ_BYTES = 512
_CHUNK_BYTES = 2**16


class CorruptArchiveError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a WARC/1.1 record, percent-encoding header control characters to keep lines intact."""
    fields = (f"{name}: {value}" for name, value in headers.items())
    lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in fields
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a standard gzip member that stores its size so readers can skip it."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    body = compressed + struct.pack("<II", zlib.crc32(record), len(record))
    size = _SIZED_HEADER_BYTES + len(body)
    return (
        struct.pack(
            _SIZED_HEADER_FORMAT,
            _GZIP_FEXTRA_PREFIX,
            _GZIP_MTIME_XFL_OS,
            _GZIP_SIZES_FIELD_HEADER,
            size,
            len(record),
        )
        + body
    )


def read_records(
    file: BinaryIO, header_filter: Callable[[Headers], bool], with_blocks: bool = True
) -> Iterator[tuple[Headers, bytes | None]]:
    """Yield the headers (names lowercased) and block of each record matching ``header_filter``.

    Other blocks are skipped by seeking in uncompressed files and size-prefixed gzip members. In
    other gzip data they must be decompressed and discarded.

    Raises:
        CorruptArchiveError: at the first record that cannot be read.
    """
    try:
        for stream, is_single_record in _iter_record_streams(file):
            while headers := _read_headers(stream):
                length, is_match, block = (
                    int(headers["content-length"]),
                    header_filter(headers),
                    None,
                )
                if length < 0:
                    raise ValueError("negative length")
                if is_match and with_blocks:
                    block = stream.read(length)
                elif not is_single_record:
                    stream.seek(length, io.SEEK_CUR)
                skip_rest_of_member = is_single_record and block is None
                if not skip_rest_of_member and stream.readline(2) not in (
                    b"\r\n",
                    b"\n",
                ):
                    raise EOFError("a block is not as long as stated")
                if is_match:
                    yield headers, block
                if skip_rest_of_member:
                    break
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(repr(error)) from error


def _iter_record_streams(file: BinaryIO) -> Iterator[tuple[BinaryIO, bool]]:
    """Yield each record stream in the file, with a flag for whether it holds a single record."""
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    while offset < file_size:
        file.seek(offset)
        header = file.read(_SIZED_HEADER_BYTES).ljust(_SIZED_HEADER_BYTES)
        prefix, _, field_header, size, _ = struct.unpack(_SIZED_HEADER_FORMAT, header)
        file.seek(offset)
        if (prefix, field_header) != (
            _GZIP_FEXTRA_PREFIX,
            _GZIP_SIZES_FIELD_HEADER,
        ) or not len(header) < size <= file_size - offset:
            yield (
                gzip.GzipFile(fileobj=file) if header.startswith(_GZIP_MAGIC) else file
            ), False
            return
        yield io.BufferedReader(_GzipMemberReader(file, size), _HEADER_READ_BYTES), True
        offset += size


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses a single gzip member of known size."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._unread = file, size
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail
            if not compressed:
                compressed = self._file.read(min(self._unread, _CHUNK_BYTES))
                self._unread -= len(compressed)
            data = self._inflater.decompress(compressed, len(buffer))
            if not data and not compressed:
                raise EOFError("a gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (version := stream.readline(_HEADER_READ_BYTES)).isspace():
        continue
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {version[:20]!r}")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] += " " + line.strip()
            continue
        name, value = (part.strip(" \t") for part in line.split(":", 1))
        name = name.lower()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers:
        raise EOFError("a record has no headers")
    return headers


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its header section and raw body."""
    header_bytes, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return header_bytes.decode("latin-1"), b"".join(body)
