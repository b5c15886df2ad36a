"""Convert a folder of ARC files to WARC, deduplicating payloads.

The archives are read twice. The first pass indexes their records with a hash of each payload, and Spark finds
the duplicates in this narrow index. The second pass rewrites each file using its own list of duplicates.
Payloads are therefore streamed from file to file and never shuffled.
"""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.files import Folder
from grantbook.functions.joins import join_on
from grantbook.llm.archives.arc import ArcRecord, iter_arc_records
from grantbook.llm.archives.records import CorruptRecord
from grantbook.llm.archives.streams import (
    resolve_uri,
    list_archives,
    make_folder,
    publishing,
    scan_archives,
)
from grantbook.llm.archives.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    digest,
    format_record,
    split_http,
)
from grantbook.llm.frames import materialize

_INDEX_SCHEMA = """
    archive string, offset long, record_id string, record_type string, url string, date string,
    http_headers string, payload_sha256 binary, payload_bytes long, problem string"""
_SUMMARY_SCHEMA = (
    "archive string, warc string, n_records long, n_revisits long, n_damaged long"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def index_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record, without the payload, for the ``.arc`` and ``.arc.gz`` files under ``folder``.

    A corrupt byte range produces a row with only ``archive``, ``offset`` and ``problem`` set.
    """
    folder = resolve_uri(spark, folder)
    return scan_archives(
        list_archives(spark, folder, "arc"),
        partial(_iter_index_rows, folder),
        _INDEX_SCHEMA,
    )


def convert_arcs(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    min_revisit_bytes: int = 0,
    first_by: Sequence[str | Column] = ("date",),
) -> DataFrame:
    """Convert each archive ``NAME`` to ``NAME.warc.gz`` in a new ``warc_folder`` and return a per-file summary.

    The file description becomes a ``warcinfo`` record, an HTTP or DNS response a ``response``, and anything
    else a ``resource``. Record IDs are derived from the file's relative path, the record's offset and its
    header line, so the output is byte-for-byte reproducible. Each record is a separate gzip member.

    HTTP responses with identical payloads of at least ``min_revisit_bytes``, including empty ones, are
    deduplicated: the first in ``first_by`` order is stored and the rest become ``revisit`` records that refer
    to it. ``first_by`` may use any column of :func:`index_arcs`; nulls sort last, and ties are broken by
    archive and offset. Blank header fields are omitted, and URLs and payloads have no length limit. If there
    are no archives, the output folder is empty.

    Corrupt records and gzip members are skipped and counted in ``n_damaged``; all valid ones are still
    converted. Use :func:`~grantbook.llm.archives.verification.convert_and_verify` to fail on any corruption.
    """
    arc_folder, warc_folder = resolve_uri(spark, arc_folder), resolve_uri(
        spark, warc_folder
    )
    if Folder(spark, warc_folder).exists():
        raise FileExistsError(warc_folder)
    archives = list_archives(spark, arc_folder, "arc")
    revisits = _find_revisits(
        index_arcs(spark, arc_folder), min_revisit_bytes, first_by
    )
    make_folder(warc_folder)

    def convert_archive(group: pa.Table) -> pa.Table:
        originals = dict(
            zip(group["offset"].to_pylist(), group["original"].to_pylist())
        )
        return pa.Table.from_pylist(
            [
                _convert_file(
                    arc_folder, warc_folder, group["archive"][0].as_py(), originals
                )
            ]
        )

    # The rows are tiny compared to the files they represent, so Spark must not coalesce their partitions.
    inputs = archives.unionByName(revisits, allowMissingColumns=True).repartition(
        2 * archives.count() + 1, "archive"
    )
    return materialize(
        inputs.groupBy("archive").applyInArrow(convert_archive, _SUMMARY_SCHEMA)
    )


def _find_revisits(
    index: DataFrame, min_bytes: int, first_by: Sequence[str | Column]
) -> DataFrame:
    """Return the ``archive``, ``offset`` and ``original`` of each response with a duplicate payload."""
    sort_keys = [sort_key for key in first_by for sort_key in (F.isnull(key), key)]
    record = F.struct(
        F.struct(*sort_keys), "archive", "offset", "record_id", "url", "date"
    ).alias("record")
    candidates = index.where(
        f"http_headers IS NOT NULL AND payload_bytes >= {min_bytes}"
    )
    responses = materialize(candidates.select("payload_sha256", record))
    by_payload = responses.groupBy("payload_sha256").agg(
        F.min("record").alias("first"), F.count("*").alias("n")
    )
    return (
        join_on(responses, by_payload.where("n > 1"), ["payload_sha256"])
        .where("record.record_id <> first.record_id")
        .selectExpr(
            "record.archive",
            "record.offset",
            "struct(first.record_id, first.url, first.date) AS original",
        )
    )


class _ConvertedRecord:
    """An ARC record mapped to WARC fields."""

    def __init__(self, archive: str, record: ArcRecord):
        self.source = record
        self.record_id = f"<{uuid5(NAMESPACE_URL, f'{archive} {record.offset} {record.header_line.hex()}').urn}>"
        self.date = record.date.isoformat().replace("+00:00", "Z")
        self.url = record.url.replace(" ", "%20")
        scheme = record.url.partition(":")[0].lower()
        is_http = scheme in ("http", "https") and record.content.startswith(b"HTTP/")
        self.http_headers, self.payload = (
            split_http(record.content) if is_http else (None, record.content)
        )
        self.content_type = (
            HTTP_RESPONSE_CONTENT_TYPE if is_http else record.content_type
        )
        self.type = (
            "warcinfo"
            if record.describes_file
            else "response" if is_http or scheme == "dns" else "resource"
        )

    def as_bytes(self, original: dict | None) -> bytes:
        """Serialize the full record, or a revisit record if ``original`` is given."""
        fields = {
            "WARC-Type": self.type,
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.date,
        }
        if self.type == "warcinfo":
            return format_record(
                fields | {"Content-Type": "text/plain"},
                self.source.header_line + self.payload,
            )
        fields |= {
            "WARC-Target-URI": self.url,
            "WARC-IP-Address": (
                None if self.source.ip in ("0", "0.0.0.0") else self.source.ip
            ),
            "WARC-Payload-Digest": digest(self.payload),
            "Content-Type": (
                self.content_type
                if "/" in (self.content_type or "")
                else "application/octet-stream"
            ),
            "ARC-Checksum": self.source.checksum,
            "ARC-Location": self.source.location,
        }
        if not original:
            return format_record(fields, self.source.content)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
        return format_record(fields, self.http_headers)


def _iter_index_rows(folder: str, archive: str) -> Iterator[dict]:
    for arc_record in iter_arc_records(f"{folder}/{archive}"):
        if isinstance(arc_record, CorruptRecord):
            yield arc_record._asdict()
            continue
        record = _ConvertedRecord(archive, arc_record)
        yield {
            "offset": arc_record.offset,
            "record_id": record.record_id,
            "record_type": record.type,
            "url": record.url,
            "date": record.date,
            "http_headers": record.http_headers
            and record.http_headers.decode("latin-1"),
            "payload_sha256": hashlib.sha256(record.payload).digest(),
            "payload_bytes": len(record.payload),
        }


def _convert_file(
    arc_folder: str, warc_folder: str, archive: str, originals: dict[int, dict]
) -> dict:
    warc = f"{archive}.warc.gz"
    counts = Counter(n_records=0, n_revisits=0, n_damaged=0)
    with publishing(f"{warc_folder}/{warc}") as stream:
        for record in iter_arc_records(f"{arc_folder}/{archive}"):
            if isinstance(record, CorruptRecord):
                counts.update(n_damaged=1)
                continue
            original = originals.get(record.offset)
            stream.write(
                gzip.compress(
                    _ConvertedRecord(archive, record).as_bytes(original),
                    compresslevel=6,
                    mtime=0,
                )
            )
            counts.update(n_records=1, n_revisits=bool(original))
    return {"archive": archive, "warc": warc, **counts}
