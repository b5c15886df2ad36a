"""Convert archives and verify that no records were lost, as required before retiring the source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from grantbook.functions.expressions import aggregate, union_all
from grantbook.llm.archives.conversion import convert_arcs
from grantbook.llm.archives.warc import read_warcs, resolve_revisits
from grantbook.llm.frames import materialize


class RecordLossError(Exception):
    """Raised when an archive is corrupt or the records read back do not match those written."""


def convert_and_verify(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    key: Column,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Run :func:`convert_arcs`, read the output back, and return one row per record, excluding ``warcinfo``.

    ``key`` identifies a record from its ``url`` or ``http_headers``. Among duplicate payloads, the one with the
    smallest key is stored. Keys need not be unique, and nulls sort last. The output columns are ``key``,
    ``payload_bytes`` and ``payload_digest`` (both for the full payload), ``record_type``, and ``refers_to``
    (the key of a revisit's original).

    Raises :class:`RecordLossError` if any record was corrupt, or is missing or changed when read back.
    """
    summary = convert_arcs(
        spark, arc_folder, warc_folder, min_revisit_bytes, first_by=[key]
    )
    columns = (
        "archive",
        "problem",
        "record_id",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload_bytes",
    )
    records = materialize(
        read_warcs(spark, warc_folder, with_payloads=False).select(
            key.alias("key"), *columns
        )
    )
    verify_conversion(summary, records)
    return resolve_revisits(
        records.where("record_type <> 'warcinfo'"), "key", "payload_bytes"
    ).selectExpr(
        "key",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.key AS refers_to",
    )


def verify_conversion(summary: DataFrame, records: DataFrame) -> None:
    """Reconcile the ``summary`` from :func:`convert_arcs` with the ``records`` from :func:`read_warcs`."""
    expected = summary.selectExpr("warc", "n_damaged", "n_records AS n_missing")
    actual = records.selectExpr(
        "archive AS warc", "int(problem IS NOT NULL) AS n_damaged", "-1 AS n_missing"
    )
    totals = aggregate(
        union_all([expected, actual]),
        ["warc"],
        n_damaged="sum(n_damaged)",
        n_missing="sum(n_missing)",
    )
    n_failed, first_warc = (
        totals.where("n_damaged > 0 OR n_missing <> 0")
        .selectExpr("count(*)", "min(warc)")
        .first()
    )
    if n_failed:
        raise RecordLossError(
            f"{n_failed} archive(s) have damaged or missing records, the first being {first_warc}"
        )
