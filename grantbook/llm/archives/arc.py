"""Parser for the ARC format (Burner and Kahle, 1996), versions 1 and 2.

A record consists of a header line ending in the content length, the content, and a line feed. The first record
of a file has a ``filedesc:`` URL. Its content begins with the version, which determines the header fields of the
remaining records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from grantbook.llm.archives.records import (
    MALFORMED_HEADER,
    UNKNOWN_VERSION,
    CorruptRecord,
    ByteStreamReader,
    read_records,
)
from grantbook.llm.archives.streams import reading

_SCHEME = re.compile(rb"[A-Za-z][\w+.-]*:")
# Old crawlers left spaces in URLs and content types, and wrote dates without seconds or without a time.
_LEADING_FIELDS = (
    rb"(?>(?P<url>%b.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>\d{8}(?:\d\d){0,3}) )(?P<type>.*?)"
    % _SCHEME.pattern
)
_VERSION_2_FIELDS = rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+)"
_HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _LEADING_FIELDS + rb" " + _VERSION_2_FIELDS + rb" (?P<length>\d{1,18})\r?\n"
    ),
}
_FILEDESC_SCHEME = "filedesc:"


class ArcRecord(NamedTuple):
    """A parsed ARC record.

    ``offset`` counts uncorrupted, uncompressed bytes. ``checksum`` and ``location`` exist in version 2 only.
    """

    offset: int
    header_line: bytes
    url: str
    ip: str | None
    date: datetime
    content_type: str | None
    checksum: str | None
    location: str | None
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith(_FILEDESC_SCHEME)


def iter_arc_records(path: str) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield the records of an uncompressed or gzipped ARC file."""
    with reading(path, _SCHEME) as reader:
        yield from parse_arc(reader)


def parse_arc(reader: ByteStreamReader) -> Iterator[ArcRecord | CorruptRecord]:
    """Parse records from an uncompressed stream, which may contain several concatenated ARC files.

    A header line may have any length. Records are delimited only by their declared length, so content may
    contain arbitrary bytes. Each corrupt byte range is reported once, and parsing resumes at the next valid
    header line. If a file's ``filedesc:`` record was lost, the version is inferred from each header's fields.
    """
    declared_versions: tuple[int, ...] | None = None

    def parse_record(offset: int, line: bytes) -> ArcRecord | CorruptRecord:
        nonlocal declared_versions
        try_both_versions = line.startswith(_FILEDESC_SCHEME.encode()) or (
            declared_versions is None and reader.n_gaps > 0
        )
        versions = (2, 1) if try_both_versions else declared_versions or ()
        fields = _parse_header_fields(line, versions)
        if not fields:
            return CorruptRecord(
                offset, MALFORMED_HEADER if versions else UNKNOWN_VERSION
            )
        length = int(fields["length"])
        content = reader.block(length)
        record = ArcRecord(
            offset,
            line,
            *map(fields.get, ("url", "ip", "date", "type", "checksum", "location")),
            content,
        )
        if record.describes_file:
            declared_versions = {b"1 ": (1,), b"2 ": (2,)}.get(content[:2], ())
        # ARC writers differ on whether the first record's length includes its trailing line feeds.
        separator = b"" if record.describes_file else reader.line()
        if len(content) == length and not separator.strip():
            return record
        reader.unread(content + separator)
        return CorruptRecord(
            offset, "truncated" if len(content) < length else "wrong_length"
        )

    return read_records(reader, _SCHEME, parse_record)


def _parse_header_fields(line: bytes, versions: tuple[int, ...]) -> dict | None:
    """Parse a header line into fields, mapping ``-`` to None. Return None if it is invalid in all ``versions``."""
    for match in filter(
        None, (_HEADER_PATTERNS[version].fullmatch(line) for version in versions)
    ):
        fields = {
            name: None if value in (b"", b"-") else _percent_encode(value)
            for name, value in match.groupdict().items()
        }
        digits = fields["date"].ljust(14, "0")
        try:
            return fields | {
                "date": datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}").replace(
                    tzinfo=UTC
                )
            }
        except ValueError:
            return None
    return None


def _percent_encode(field: bytes) -> str:
    """Percent-encode a field's control and non-ASCII bytes, since their encoding is unknown."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()
