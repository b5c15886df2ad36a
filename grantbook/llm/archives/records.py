"""Shared ARC and WARC parsing: read records with a header line and declared length, and recover from corruption."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from typing import NamedTuple, TypeVar

Record = TypeVar("Record")

# Error codes for a line that does not start a record. They are not reported repeatedly within a corrupt range.
MALFORMED_HEADER = "malformed_header"
UNKNOWN_VERSION = "unknown_version"

# A prefix of this length is enough to tell whether a line could start a record.
_PEEK_BYTES = 2**10


class CorruptRecord(NamedTuple):
    """A format violation in a file. The offset is None if the compressed data is corrupt."""

    offset: int | None
    problem: str


class _StreamGapError(Exception):
    """Raised when bytes are missing from the stream. Reading can resume after the gap."""


class ByteStreamReader:
    """Read lines and blocks of any length from the byte chunks in ``pieces``, where None marks missing bytes."""

    def __init__(self, pieces: Iterable[bytes | None]):
        self._pieces = iter(pieces)
        self._piece = BytesIO()
        self.position = self.n_gaps = 0

    def line(self, prefix: re.Pattern[bytes] | None = None) -> bytes:
        """Read the next line. A long line is truncated if its start does not match ``prefix``."""
        line, should_buffer = bytearray(), True
        while True:
            chunk = self._piece.readline()
            self.position += len(chunk)
            if should_buffer:
                line += chunk
                should_buffer = (
                    not prefix
                    or len(line) < _PEEK_BYTES
                    or prefix.match(line, 0, _PEEK_BYTES) is not None
                )
            if chunk.endswith(b"\n") or not self._advance():
                return bytes(line)

    def block(self, length: int) -> bytes:
        """Read up to ``length`` bytes. Even if the length is corrupt, memory use is bounded by the remaining data."""
        chunks, end = [], self.position + length
        while True:
            chunks.append(self._piece.read(end - self.position))
            self.position += len(chunks[-1])
            if self.position == end or not self._advance():
                return b"".join(chunks)

    def unread(self, data: bytes) -> None:
        """Push back a block whose declared length was wrong, since it may contain valid records."""
        self._piece = BytesIO(data + self._piece.read())
        self.position -= len(data)

    def _advance(self) -> bool:
        chunk = next(self._pieces, b"")
        if chunk is None:
            self.n_gaps += 1
            raise _StreamGapError
        self._piece = BytesIO(chunk)
        return bool(chunk)


def read_records(
    reader: ByteStreamReader,
    header_pattern: re.Pattern[bytes],
    parse: Callable[[int, bytes], Record | CorruptRecord],
) -> Iterator[Record | CorruptRecord]:
    """Yield records by calling ``parse(offset, line)`` on each non-blank line found at a record boundary."""
    is_corrupt = False
    while True:
        offset = reader.position
        try:
            line = reader.line(header_pattern)
            if not line:
                return
            if not line.strip():
                continue
            record = parse(offset, line)
        except _StreamGapError:
            record = CorruptRecord(None, "broken_compression")
        was_corrupt = is_corrupt
        is_corrupt = isinstance(record, CorruptRecord)
        if not (
            was_corrupt
            and is_corrupt
            and record.problem in (MALFORMED_HEADER, UNKNOWN_VERSION)
        ):
            yield record
