"""Serialize WARC 1.1 (ISO 28500) records and read a folder of WARC files into a DataFrame."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.functions.joins import join_on
from grantbook.llm.archives.records import (
    MALFORMED_HEADER,
    CorruptRecord,
    ByteStreamReader,
    read_records,
)
from grantbook.llm.archives.streams import (
    resolve_uri,
    list_archives,
    reading,
    scan_archives,
)
from grantbook.llm.frames import look_up

HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"

_RECORD_SCHEMA = """
    archive string, offset long, record_id string, record_type string, url string, date string, refers_to string,
    http_headers string, payload_digest string, payload_bytes long, payload binary, problem string"""
_VERSION_LINE = re.compile(rb"WARC/")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class WarcRecord(NamedTuple):
    """A parsed WARC record. ``offset`` is in uncompressed bytes, and the keys of ``fields`` are lowercase."""

    offset: int
    fields: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the trailing blank line, and its raw payload."""
    separator = _BLANK_LINE.search(message)
    return (
        (message[: separator.end()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` that are None and adding the block digest and content length."""
    headers = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def iter_warc_records(location: str) -> Iterator[WarcRecord | CorruptRecord]:
    """Yield the records of a plain or gzipped file. After corrupt data, resume at the next version line."""
    with reading(location, _VERSION_LINE) as reader:
        yield from read_records(reader, _VERSION_LINE, partial(_parse_record, reader))


def read_warcs(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under ``folder``, if there are any.

    ``payload_digest`` is the base32 SHA-1 of the payload as read, or the declared digest for a revisit.
    ``problem`` is ``wrong_digest`` if a record does not match its SHA-1 block digest. An unreadable byte range
    produces a row with only ``archive``, ``offset`` and ``problem`` set.
    """
    folder = resolve_uri(spark, folder)
    records = scan_archives(
        list_archives(spark, folder, "warc"),
        partial(_iter_archive_rows, folder, with_payloads),
        _RECORD_SCHEMA,
    )
    parsed = records.withColumn("date", F.try_to_timestamp("date"))
    return parsed if with_payloads else parsed.drop("payload")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, or null if there is none."""
    revisits = records.where("refers_to IS NOT NULL")
    originals = records.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    referenced = join_on(originals, revisits, ["refers_to"], "semi").dropDuplicates(
        ["refers_to"]
    )
    resolved = look_up(revisits.drop("original"), referenced, "refers_to")
    return resolved.unionByName(
        records.where("refers_to IS NULL").drop("original"), allowMissingColumns=True
    )


def _parse_record(
    reader: ByteStreamReader, offset: int, first_line: bytes
) -> WarcRecord | CorruptRecord:
    lines = [first_line if _VERSION_LINE.match(first_line) else b""]
    while lines[-1].strip():
        lines.append(reader.line())
    unfolded = re.sub(r"\r?\n[ \t]+", " ", b"".join(lines).decode(errors="replace"))
    fields = {
        name.lower(): value.strip()
        for name, value in re.findall(r"(?m)^([\w-]+):(.*)", unfolded)
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return CorruptRecord(offset, MALFORMED_HEADER)
    block = reader.block(int(fields["content-length"]))
    if len(block) == int(fields["content-length"]):
        return WarcRecord(offset, fields, block)
    reader.unread(block)
    return CorruptRecord(offset, "truncated")


def _iter_archive_rows(
    folder: str, with_payloads: bool, archive: str
) -> Iterator[dict]:
    for record in iter_warc_records(f"{folder}/{archive}"):
        if isinstance(record, CorruptRecord):
            yield record._asdict()
            continue
        field = record.fields.get
        is_http = field("content-type", "").startswith("application/http")
        headers, payload = split_http(record.block) if is_http else (None, record.block)
        is_revisit = field("warc-type") == "revisit"
        declared_digest = field("warc-block-digest", "")
        is_intact = not re.fullmatch(
            "sha1:[A-Z2-7]{32}", declared_digest
        ) or declared_digest == digest(record.block)
        yield {
            "offset": record.offset,
            "record_id": field("warc-record-id"),
            "record_type": field("warc-type"),
            "url": field("warc-target-uri"),
            "date": field("warc-date"),
            "refers_to": field("warc-refers-to"),
            "http_headers": headers and headers.decode("latin-1"),
            "payload_digest": (
                field("warc-payload-digest", "") if is_revisit else digest(payload)
            ).partition(":")[2],
            "payload_bytes": None if is_revisit else len(payload),
            "payload": payload if with_payloads and not is_revisit else None,
            "problem": None if is_intact else "wrong_digest",
        }
