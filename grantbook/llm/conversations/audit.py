"""Build one audit row per conversation with its faults, its edits and a checksum of the repaired transcript."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import join_on
from grantbook.llm.conversations.search import DELETE, INSERT

AUDIT_METRICS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# The difference between two turn numbers can overflow a long.
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


def audit_repairs(plans: DataFrame) -> DataFrame:
    """Summarize the output of :func:`~grantbook.llm.conversations.repair.plan_repairs` per ``conv_id``.

    - ``gaps``: the number of missing turns between the first and last, or null if it overflows a long;
    - ``blank``, ``duplicate`` and ``truncated``: the number of rows with each fault;
    - ``illegal``: the number of role transitions other than system-user, user-assistant and assistant-user;
    - ``cost`` and ``audit``: the total edit cost and the concatenated edit codes;
    - ``repaired_sha256``: the checksum of the repaired rows, formatted as ``role:text`` and joined by newlines.

    A checksum must be computed sequentially, so all parts of a long conversation are streamed through one task
    in batches.
    """
    parts = _audit_parts(plans)
    single = parts.where("part = 0 AND is_last").withColumn(
        "repaired_sha256", F.sha2("transcript", 256)
    )
    multi = parts.where("part > 0 OR NOT is_last")
    sorted_parts = (
        multi.drop(*AUDIT_METRICS)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    merged = sorted_parts.mapInArrow(
        _merge_part_audits,
        single.select("conv_id", "audit", "repaired_sha256").schema.toNullable(),
    )
    totals = aggregate(
        multi, ["conv_id"], **{name: f"sum({name})" for name in AUDIT_METRICS}
    )
    return single.unionByName(
        join_on(totals, merged, ["conv_id"]), allowMissingColumns=True
    ).select(
        "conv_id",
        *(F.col(name).try_cast("long") for name in AUDIT_METRICS),
        "audit",
        "repaired_sha256",
    )


def _audit_parts(plans: DataFrame) -> DataFrame:
    input_rows = f"""transform(filter(edits, each -> each.edit <> '{INSERT}'),
                          each -> named_struct('turn', each.turn, 'old_role', each.old_role))"""
    adjacent_pairs = "transform(given, (row, at) -> named_struct('a', coalesce(get(given, at - 1), before), 'b', row))"
    gap_size = f"CAST(greatest(CAST(pair.b.turn AS {_WIDE_DECIMAL_TYPE}) - pair.a.turn - 1, 0) AS {_WIDE_DECIMAL_TYPE})"
    role_transition = "concat(left(pair.a.old_role, 1), left(pair.b.old_role, 1))"
    lines = f"transform(filter(edits, each -> each.edit <> '{DELETE}'), each -> concat(each.role, ':', each.text))"
    return (
        plans.selectExpr("*", f"{input_rows} AS given")
        .selectExpr("*", f"{adjacent_pairs} AS pairs")
        .selectExpr(
            *("conv_id", "part", "is_last"),
            f"aggregate(pairs, CAST(0 AS {_WIDE_DECIMAL_TYPE}), (total, pair) -> total + {gap_size}) AS gaps",
            *(
                f"size(filter(edits.fault, each -> each = '{fault}')) AS {fault}"
                for fault in AUDIT_METRICS[1:4]
            ),
            f"size(filter(pairs, pair -> {role_transition} NOT IN ('su', 'ua', 'au'))) AS illegal",
            "aggregate(edits.cost, 0L, (total, each) -> total + each) AS cost",
            "array_join(edits.edit, '') AS audit",
            f"array_join({lines}, '\\n') AS transcript",
        )
    )


def _merge_part_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each conversation's parts into one ``audit`` string and checksum. Parts must arrive in order."""
    edit_codes = []
    checksum = hashlib.sha256()
    separator = b""
    for batch in batches:
        audits, checksums = [], []
        for audit, transcript, is_last in zip(
            batch["audit"], batch["transcript"], batch["is_last"].to_pylist()
        ):
            edit_codes.append(audit.as_py())
            if transcript_bytes := transcript.as_buffer().to_pybytes():
                checksum.update(separator + transcript_bytes)
                separator = b"\n"
            if is_last:
                audits.append("".join(edit_codes))
                checksums.append(checksum.hexdigest())
                edit_codes = []
                checksum = hashlib.sha256()
                separator = b""
        columns = [
            batch["conv_id"].filter(batch["is_last"]),
            pa.array(audits, "string"),
            pa.array(checksums, "string"),
        ]
        yield pa.record_batch(columns, ["conv_id", "audit", "repaired_sha256"])
