"""Tests for ARC to WARC conversion. All crawls, addresses and corrupt data are synthetic."""

import base64
import gzip
import hashlib
import random
import re
import tracemalloc
from datetime import UTC, datetime
from itertools import chain, repeat

import pytest
from pyspark.sql import functions as F

from grantbook.llm.archives.arc import iter_arc_records, parse_arc
from grantbook.llm.archives.conversion import convert_arcs, index_arcs
from grantbook.llm.archives.records import CorruptRecord, ByteStreamReader
from grantbook.llm.archives.verification import (
    RecordLossError,
    convert_and_verify,
    verify_conversion,
)
from grantbook.llm.archives.warc import format_record, read_warcs, resolve_revisits
from tests.checks import rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(
    content,
    url="http://example.org/",
    date="19961104142103",
    version=1,
    content_type="text/html",
):
    v2_fields = " 200 5d41402abc4b2a76 - 209 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(content)}\n".encode(
            "latin-1"
        )
        + content
        + b"\n"
    )


def make_filedesc_record(version=1):
    version_block = f"{version} 0 Example Crawler\nURL IP-address Archive-date Content-type Archive-length\n"
    return record(
        version_block.encode(),
        "filedesc://crawl.arc",
        version=version,
        content_type="text/plain",
    )


def parse_records_or_errors(*chunks):
    return [
        rec.problem if isinstance(rec, CorruptRecord) else rec
        for rec in parse_arc(ByteStreamReader(chunks))
    ]


def read_record_contents(tmp_path, *members):
    (tmp_path / "a.arc.gz").write_bytes(b"".join(members))
    return [
        getattr(rec, "content", None)
        for rec in iter_arc_records(str(tmp_path / "a.arc.gz"))
    ]


def corrupt_byte(data, offset):
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


@pytest.fixture
def write(tmp_path):
    def write_archive(name, *records):
        path = tmp_path / "old crawl" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            b"".join(map(gzip.compress, records) if name.endswith(".gz") else records)
        )
        return str(tmp_path / "old crawl")

    return write_archive


def test_parses_version_specific_header_fields():
    v1_record = record(
        b"x",
        "http://example.org/a b/\xe9",
        "199611041421",
        content_type="text/html; charset=x",
    )
    _, first, _, second = parse_records_or_errors(
        make_filedesc_record(1),
        v1_record,
        make_filedesc_record(2),
        record(b"y", version=2),
    )
    assert first[2:] == (
        *(
            "http://example.org/a b/%E9",
            "192.0.2.7",
            datetime(1996, 11, 4, 14, 21, tzinfo=UTC),
        ),
        *("text/html; charset=x", None, None, b"x"),
    )
    assert second[5:] == ("text/html", "5d41402abc4b2a76", None, b"y")
    assert first.offset == len(make_filedesc_record(1))


def test_records_are_delimited_only_by_declared_length():
    contents = [
        b"",
        b"\n\n",
        record(b"a record inside a record"),
        make_filedesc_record(2),
    ]
    assert [
        rec.content
        for rec in parse_records_or_errors(
            make_filedesc_record(), *map(record, contents)
        )[1:]
    ] == contents


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (b"two lines\nof rubbish\n", "malformed_header"),
        (record(b"x", date="19961304142103"), "malformed_header"),
        (record(b"x").replace(b" 1\n", b" -1\n"), "malformed_header"),
        (record(b"longer\nthan said").replace(b" 16\n", b" 3\n"), "wrong_length"),
        (record(b"shorter").replace(b" 7\n", b" 30\n"), "wrong_length"),
        (record(b"shorter").replace(b" 7\n", b" 3000\n"), "truncated"),
    ],
)
def test_parsing_resumes_after_corrupt_record(damaged, problem):
    _, error, next_record = parse_records_or_errors(
        make_filedesc_record(), damaged, record(b"sound")
    )
    assert (error, next_record.content) == (problem, b"sound")


def test_reports_truncated_files_and_missing_or_mismatched_versions():
    assert parse_records_or_errors(make_filedesc_record(), record(b"cut off")[:-4])[
        1:
    ] == ["truncated"]
    assert parse_records_or_errors(
        make_filedesc_record(), record(b"x").replace(b" 1\n", b" 999999999999999\n")
    )[1:] == ["truncated"]
    assert parse_records_or_errors(make_filedesc_record(2), record(b"of version 1"))[
        1:
    ] == ["malformed_header"]
    assert parse_records_or_errors(record(b"x"), record(b"y")) == ["unknown_version"]
    assert parse_records_or_errors() == []


def test_converted_record_has_standard_warc_fields(spark, write, tmp_path):
    convert_arcs(
        spark,
        write(
            "a.arc", make_filedesc_record(2), record(HTTP_HEADERS + b"hello", version=2)
        ),
        str(tmp_path / "warc"),
    )
    text = gzip.decompress((tmp_path / "warc" / "a.arc.warc.gz").read_bytes()).decode()
    assert re.fullmatch(
        r"WARC/1\.1\r\nWARC-Type: warcinfo\r\n.*Example Crawler.*\r\n\r\n"
        r"WARC/1\.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>\r\n"
        r"WARC-Date: 1996-11-04T14:21:03Z\r\nWARC-Target-URI: http://example.org/\r\nWARC-IP-Address: 192.0.2.7\r\n"
        r"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
        r"Content-Type: application/http;msgtype=response\r\nARC-Checksum: 5d41402abc4b2a76\r\n"
        rf"WARC-Block-Digest: sha1:[A-Z2-7]{{32}}\r\nContent-Length: 49\r\n\r\n{HTTP_HEADERS.decode()}hello\r\n\r\n",
        text,
        re.DOTALL,
    )


def test_payloads_round_trip_and_are_deduplicated(spark, write, tmp_path):
    rng = random.Random(1)
    base_payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        "é😀".encode(),
        *map(rng.randbytes, (9, 99, 9_000_000)),
    ]
    payloads = base_payloads * 2 + [b"hot"] * 48
    for file_index, (version, name) in enumerate(
        [(1, "a.arc"), (2, "b 100%.arc.gz"), (1, "deep/a.arc")]
    ):
        indices = range(file_index, 60, 3)
        pages = [
            record(
                HTTP_HEADERS + payloads[n],
                f"http://example.org/{n}",
                f"199611041421{n:02}",
                version,
            )
            for n in indices
        ]
        folder = write(name, make_filedesc_record(version), *pages)
    summary_df = convert_arcs(spark, folder, str(tmp_path / "new warc"))
    assert rows(
        summary_df, "count(*)", "sum(n_records)", "sum(n_revisits)", "sum(n_damaged)"
    ) == [(3, 63, 53, 0)]

    records_df = resolve_revisits(
        read_warcs(spark, str(tmp_path / "new warc")).where("url IS NOT NULL"),
        "url",
        "payload",
    )
    assert rows(
        records_df,
        "second(date)",
        "coalesce(payload, original.payload)",
        "original.url",
        "problem",
    ) == [
        (
            n,
            payload,
            (
                None
                if payloads.index(payload) == n
                else f"http://example.org/{payloads.index(payload)}"
            ),
            None,
        )
        for n, payload in enumerate(payloads)
    ]


def test_record_types_ties_and_small_payloads(spark, write, tmp_path):
    arc_records = [
        record(b"A 192.0.2.1", "dns:example.org"),
        record(b"a file", "ftp://example.org/f", content_type="-"),
    ]
    arc_records += [
        record(b"without headers"),
        record(HTTP_HEADERS + b"tiny"),
        record(HTTP_HEADERS + b"large"),
    ]
    convert_arcs(
        spark,
        write("a.arc", make_filedesc_record(), *arc_records, *arc_records),
        str(tmp_path / "warc"),
        min_revisit_bytes=5,
    )
    warc_records = rows(
        read_warcs(spark, str(tmp_path / "warc")), "offset", "record_type", "record_id"
    )
    assert [record_type for _, record_type, _ in warc_records] == [
        *("warcinfo", "response", "resource", "resource", "response", "response"),
        *("response", "resource", "resource", "response", "revisit"),
    ]
    assert len({record_id for *_, record_id in warc_records}) == 11


def test_conversion_is_deterministic_and_never_overwrites(spark, write, tmp_path):
    folder = write(
        "a.arc.gz", make_filedesc_record(), record(HTTP_HEADERS), record(HTTP_HEADERS)
    )
    for name in ("first", "second"):
        convert_arcs(spark, folder, str(tmp_path / name))
    (first,), (second,) = ((tmp_path / name).iterdir() for name in ("first", "second"))
    assert first.read_bytes() == second.read_bytes()
    with pytest.raises(FileExistsError):
        convert_arcs(spark, folder, str(tmp_path / "first"))


def test_recovers_valid_records_from_truncated_archive(spark, write, tmp_path):
    folder = write(
        "a.arc.gz",
        make_filedesc_record(),
        record(HTTP_HEADERS + b"sound"),
        record(random.Random(1).randbytes(99)),
    )
    path = tmp_path / "old crawl" / "a.arc.gz"
    path.write_bytes(path.read_bytes()[:-30])
    assert rows(index_arcs(spark, folder), "problem") == [
        (None,),
        (None,),
        ("broken_compression",),
    ]
    assert rows(
        convert_arcs(spark, folder, str(tmp_path / "warc")), "n_records", "n_damaged"
    ) == [(2, 1)]


def test_corrupt_gzip_member_affects_only_its_own_record(tmp_path):
    texts = [b"page %d " % n * 9 for n in range(100)]
    members = [
        gzip.compress(rec, mtime=0)
        for rec in (
            make_filedesc_record(2),
            *(record(text, version=2) for text in texts),
        )
    ]
    baseline = read_record_contents(tmp_path, *members)
    assert baseline[1:] == texts
    # MTIME and the two bytes after it (XFL, OS) are the only bytes of a gzip member that are not validated.
    for target, offset in (
        (n, offset)
        for n in (0, 4, 99)
        for offset in [*range(3), *range(10, len(members[n]))]
    ):
        actual = read_record_contents(
            tmp_path,
            *members[:target],
            corrupt_byte(members[target], offset),
            *members[target + 1 :],
        )
        assert actual in (baseline, [*baseline[:target], None, *baseline[target + 1 :]])
    corrupted = [
        corrupt_byte(member, len(member) - 5) if n in (7, 8, 9, 100) else member
        for n, member in enumerate(members)
    ]
    assert read_record_contents(tmp_path, *corrupted) == [
        None if n in (7, 8, 9, 100) else content for n, content in enumerate(baseline)
    ]


def test_gzipped_payload_in_corrupt_member_is_not_parsed_as_member(tmp_path):
    stored_member = gzip.compress(
        record(gzip.compress(b"<html>no line feed")), compresslevel=0
    )
    members = (
        gzip.compress(make_filedesc_record()),
        corrupt_byte(stored_member, len(stored_member) - 5),
        gzip.compress(record(b"sound")),
    )
    assert read_record_contents(tmp_path, *members)[1:] == [None, b"sound"]


def test_gzip_members_need_not_align_with_record_boundaries(tmp_path):
    texts = [random.Random(n).randbytes(99_000).hex().encode() for n in range(50)]
    raw = b"".join([make_filedesc_record(), *map(record, texts)])
    single_member = gzip.compress(raw, compresslevel=1)
    assert read_record_contents(tmp_path, single_member)[1:] == texts
    assert read_record_contents(tmp_path, single_member[:-200])[1:] == [
        *texts[:-1],
        None,
    ]
    blocks = [
        gzip.compress(raw[offset : offset + 50_000], compresslevel=1)
        for offset in range(0, len(raw), 50_000)
    ]
    assert read_record_contents(
        tmp_path, *blocks[:5], corrupt_byte(blocks[5], 99), *blocks[6:]
    )[1:] == [texts[0], None, *texts[2:]]


def test_skips_long_malformed_line_with_bounded_memory():
    chunks = chain(
        [make_filedesc_record()], repeat(bytes(2**20), 100), [b"\n", record(b"sound")]
    )
    tracemalloc.start()
    _, corrupt_record, next_record = parse_arc(ByteStreamReader(chunks))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (corrupt_record.problem, next_record.content) == (
        "malformed_header",
        b"sound",
    ) and peak_bytes < 10 * 2**20


def test_verified_listing_matches_grouping_pages_by_payload(spark, write, tmp_path):
    pages = [
        (5, b"x"),
        (3, b"x"),
        (3, b"x"),
        (None, b"x"),
        (None, b"y"),
        (None, b"y"),
        (3, b""),
        (-1, b""),
    ]
    urls = [
        "http://example.org/",
        "http://example.org/" + "a b/" * 1_250_000,
        *["http://example.org/"] * 6,
    ]
    arc_records = [
        record(b"HTTP/1.1 200 OK\r\nId: %r\r\n\r\n%b" % page, url)
        for page, url in zip(pages, urls)
    ]
    key = F.regexp_extract("http_headers", r"Id: (\S+)", 1).try_cast("long")
    listing_df = convert_and_verify(
        spark,
        write("a.arc.gz", make_filedesc_record(), *arc_records),
        str(tmp_path / "warc"),
        key,
    )

    expected, original_ids = [], {}
    for page_id, payload in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in original_ids else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, original_ids.get(payload))
        )
        original_ids.setdefault(payload, page_id)
    assert sorted(map(repr, rows(listing_df))) == sorted(map(repr, expected))
    assert rows(read_warcs(spark, str(tmp_path / "warc")), "max(url)") == [
        (urls[1].replace(" ", "%20"),)
    ]


def test_verification_fails_on_corrupt_input_or_output(spark, write, tmp_path):
    folder = write("a.arc", make_filedesc_record(), record(HTTP_HEADERS + b"sound"))
    summary_df = convert_arcs(spark, folder, str(tmp_path / "warc"))
    verify_conversion(summary_df, read_warcs(spark, str(tmp_path / "warc")))
    path = tmp_path / "warc" / "a.arc.warc.gz"
    for corrupted in (corrupt_byte(path.read_bytes(), 50), b""):
        path.write_bytes(corrupted)
        with pytest.raises(RecordLossError, match="a.arc.warc.gz"):
            verify_conversion(summary_df, read_warcs(spark, str(tmp_path / "warc")))
    with pytest.raises(RecordLossError, match="b.arc"):
        convert_and_verify(
            spark,
            write("b.arc", make_filedesc_record(), b"rubbish\n"),
            str(tmp_path / "new"),
            F.col("url"),
        )


def test_warc_reader_verifies_lengths_and_digests(spark, write):
    valid = format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "urn:a\r\n  b"}, b"content"
    )
    folder = write(
        "a.warc",
        valid.replace(b"content", b"changed"),
        b"rubbish\r\nand more\r\n",
        valid,
        valid[:-8],
    )
    actual = rows(read_warcs(spark, folder), "offset", "url", "problem")
    assert [row[1:] for row in actual] == [
        *(("urn:a b", "wrong_digest"), (None, "malformed_header")),
        *(("urn:a b", None), (None, "truncated")),
    ]


def test_folder_without_archives_returns_no_records(spark, write, tmp_path):
    assert (
        rows(
            convert_arcs(
                spark, write("notes.txt", b"not an archive"), str(tmp_path / "warc")
            )
        )
        == []
    )
    assert rows(read_warcs(spark, str(tmp_path / "warc"))) == []
