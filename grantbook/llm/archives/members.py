"""Decompress a gzip file member by member, so that a corrupt member loses only its own data.

Archives compress each record separately for this reason. A member is accepted only after its checksum has
been verified. After a corrupt member, the file is scanned for the next gzip signature.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from io import SEEK_CUR, SEEK_END
from typing import BinaryIO

# The two gzip magic bytes, followed by the compression method byte for deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"

_PACKED_AT_ONCE, _UNPACKED_AT_ONCE = 2**14, 2**20
# Larger members are decompressed twice, first only for verification, so they are never fully held in memory.
_MAX_BUFFER_BYTES = 2**23
_RECORD_PREFIX_BYTES = 24


def decompress_members(
    file: BinaryIO, header_pattern: re.Pattern[bytes]
) -> Iterator[bytes | None]:
    """Yield decompressed chunks of a seekable ``file``, with None in place of each corrupt member.

    ``header_pattern`` matches the start of a record. A member truncated at EOF yields its available data
    before the None. Any other corrupt member yields no data, since its valid portion cannot be identified.
    """
    start, size = 0, file.seek(0, SEEK_END)
    while start < size:
        try:
            chunks, start = _read_verified_member(file, start)
        except (zlib.error, EOFError) as error:
            corrupt_start, start = start, _find_next_member(
                file, start + 1, size, header_pattern
            )
            if isinstance(error, EOFError) and start == size:
                with suppress(EOFError):
                    yield from _inflate(file, corrupt_start)
            chunks = [None]
        yield from chunks


def _inflate(
    file: BinaryIO, start: int, chunk_bytes: int = _UNPACKED_AT_ONCE
) -> Iterator[bytes]:
    """Decompress one member in chunks, leaving ``file`` at the member's end. Raises ``zlib.error`` or ``EOFError``."""
    file.seek(start)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or file.read(_PACKED_AT_ONCE)
        if chunk := decompressor.decompress(compressed, chunk_bytes):
            yield chunk
        elif not compressed and not decompressor.eof:
            raise EOFError
    file.seek(-len(decompressor.unused_data), SEEK_CUR)


def _read_verified_member(file: BinaryIO, start: int) -> tuple[Iterable[bytes], int]:
    """Verify a member and return its decompressed chunks and end offset."""
    buffered, n_bytes = [], 0
    for chunk in _inflate(file, start):
        n_bytes += len(chunk)
        if n_bytes <= _MAX_BUFFER_BYTES:
            buffered.append(chunk)
    return (
        buffered if n_bytes <= _MAX_BUFFER_BYTES else _inflate(file, start)
    ), file.tell()


def _find_next_member(
    file: BinaryIO, start: int, size: int, header_pattern: re.Pattern[bytes]
) -> int:
    """Return the offset of the first member, valid or corrupt, at or after ``start``, or ``size`` if there is none."""
    for chunk_start in range(start, size, _UNPACKED_AT_ONCE):
        file.seek(chunk_start)
        for match in re.finditer(
            GZIP_MAGIC, file.read(_UNPACKED_AT_ONCE + len(GZIP_MAGIC) - 1)
        ):
            if _is_member(file, chunk_start + match.start(), header_pattern):
                return chunk_start + match.start()
    return size


def _is_member(file: BinaryIO, start: int, header_pattern: re.Pattern[bytes]) -> bool:
    """Check whether the gzip signature at ``start`` begins an archive member.

    A gzipped payload stored verbatim inside a member has the same signature, but it neither starts with a
    record header nor ends on a member boundary.
    """
    try:
        if header_pattern.match(next(_inflate(file, start, _RECORD_PREFIX_BYTES), b"")):
            return True
        deque(_inflate(file, start), maxlen=0)
    except (zlib.error, EOFError):
        return False
    return file.read(len(GZIP_MAGIC)) in (GZIP_MAGIC, b"")
