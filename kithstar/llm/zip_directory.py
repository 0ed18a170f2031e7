"""Locate ZIP members from the central directory using a few range reads. Record layouts follow the ZIP specification."""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """A ZIP record type: its signature and a ``struct`` format that skips unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(
                f"damaged ZIP file: a {self.signature!r} record is missing"
            )
        return struct.unpack_from(self.layout, data, offset)[1:]


END = _RecordFormat(b"PK\5\6", "<4s8xIIH")
END64_LOCATOR = _RecordFormat(b"PK\6\7", "<4s4xQ4x")
END64 = _RecordFormat(b"PK\6\6", "<4s36xQQ")
CENTRAL_HEADER = _RecordFormat(b"PK\1\2", "<4s4xHH8xIIHHH8xI")
LOCAL_HEADER = _RecordFormat(b"PK\3\4", "<4s22xHH")

MAX_COMMENT = 0xFFFF
SEE_ZIP64 = 0xFFFFFFFF
ZIP64_EXTRA = 1
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11

READ_BYTES = 1 << 20


class Member(NamedTuple):
    """A file in the ZIP archive. Its stored (possibly compressed) data is ``size`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    size: int


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raises ``ValueError`` if the file is corrupt or encrypted."""
    size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    while pos < size:
        (
            flags,
            method,
            stored_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = CENTRAL_HEADER.fields(directory, pos)
        pos += CENTRAL_HEADER.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _parse_zip64_values(
            directory[pos + name_size : pos + name_size + extra_size]
        )
        _, stored_size, header_offset = (
            next(zip64_values, value) if value == SEE_ZIP64 else value
            for value in (uncompressed_size, stored_size, header_offset)
        )
        header_size = LOCAL_HEADER.size
        yield Member(
            name,
            method,
            header_offset
            + header_size
            + sum(LOCAL_HEADER.fields(file.read_at(header_size, header_offset))),
            stored_size,
        )
        pos += name_size + extra_size + comment_size


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    end_size = END.size
    locator_size = END64_LOCATOR.size
    tail_size = min(file.size(), locator_size + end_size + MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = tail_size - end_size + 1
    # The signature may also occur inside the comment. The real record is the one whose comment ends exactly at EOF.
    while pos > 0 and (pos := tail.rfind(END.signature, 0, pos + 3)) >= 0:
        size, offset, comment_size = END.fields(tail, pos)
        if pos + end_size + comment_size == tail_size:
            if pos >= locator_size and tail.startswith(
                END64_LOCATOR.signature, pos - locator_size
            ):
                (end64_offset,) = END64_LOCATOR.fields(tail, pos - locator_size)
                size, offset = END64.fields(file.read_at(END64.size, end64_offset))
            if offset + size <= file.size():
                return size, offset
    raise ValueError("no ZIP directory: the file is cut off or not a ZIP file")


def _parse_zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values that replace a central header's overflowed fields, in field order."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA:
            yield from (
                int.from_bytes(extra[start : start + 8], "little")
                for start in range(4, size - 3, 8)
            )
        extra = extra[4 + size :]


def read_member_lines(
    file: pa.NativeFile, member: Member, start: int, stop: int
) -> Iterator[bytes]:
    """Yield the lines that begin in ``[start, stop)`` of an uncompressed member, or all lines if deflated or gzipped."""
    read_start = max(0, start - 1)
    offsets = range(read_start, member.size, READ_BYTES)
    chunks = (
        file.read_at(min(READ_BYTES, member.size - pos), member.offset + pos)
        for pos in offsets
    )
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
        stop = None
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, zlib.MAX_WBITS | 16)
        stop = None
    pos, remainder = read_start, b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        for line in lines:
            if pos >= start:
                yield line
            pos += len(line) + 1
            if stop is not None and pos >= stop:
                return
    if pos >= start:
        yield remainder


def _inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
