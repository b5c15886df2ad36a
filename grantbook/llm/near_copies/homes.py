"""Co-locate candidates so that each pair is compared once, regardless of how many buckets it shares.

Every candidate belongs to one ``home`` group, and near duplicates almost always share it. When candidates from two
groups co-occur, the smaller group (the *guest*) is replicated to the larger (the *host*). A host is compared with
itself and its guests, but its guests are not compared with each other there. Both sides are split into blocks, so
tile sizes are bounded as in :mod:`grantbook.llm.near_copies.tiles`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import join_on, salted_join
from grantbook.llm.frames import materialize_narrow

_MIN_BLOCK_ROWS = 16


def assign_tiles(
    candidates: DataFrame, cooccurrences: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate the materialized ``candidates`` to each of their tiles, in the format ``link_tiles`` expects.

    A candidate has a ``node`` and a ``home`` group. Groups flagged ``is_core`` are not compared with themselves.
    ``cooccurrences`` pairs each ``home`` with the ``root`` of every match group containing one of its members.
    Blocks hold up to about ``block_rows`` rows, or fewer if a large group would otherwise limit parallelism.
    """
    sizes = materialize_narrow(
        aggregate(candidates, ["home", "is_core"], size="count(*)")
    )
    root_groups = materialize_narrow(join_on(cooccurrences.distinct(), sizes, ["home"]))
    group_pairs = salted_join(
        root_groups,
        root_groups.selectExpr("root", "struct(size, home) AS host"),
        ["root"],
    )
    group_pairs = group_pairs.where("struct(size, home) < host").selectExpr(
        "home", "is_core", "size", "host.home AS bucket"
    )
    assignments = group_pairs.distinct().unionByName(
        sizes.selectExpr("*", "home AS bucket")
    )
    bucket_stats = aggregate(
        assignments,
        ["bucket"],
        own_rows="sum(if(home = bucket, size, 0))",
        guest_rows="sum(if(home = bucket, 0, size))",
        n_partners="sum(if(home <> bucket, size, if(is_core, 0, (size - 1) / 2)))",
    )
    active_assignments = materialize_narrow(
        join_on(
            assignments.select("home", "bucket"),
            bucket_stats.where("n_partners > 0"),
            ["bucket"],
        )
    )
    n_pairs = (
        active_assignments.where("home = bucket")
        .selectExpr("coalesce(sum(own_rows * n_partners), 0)")
        .first()[0]
    )
    pairs_per_task = int(n_pairs) // int(
        active_assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_rows = min(block_rows, max(math.isqrt(pairs_per_task), _MIN_BLOCK_ROWS))
    layout = active_assignments.selectExpr(
        "home",
        "bucket",
        f"ceil(own_rows / {block_rows}) AS n_own",
        f"ceil(guest_rows / {block_rows}) AS n_guest",
    )
    blocks = join_on(candidates, layout, ["home"]).selectExpr(
        "*",
        "if(home = bucket, pmod(xxhash64(node), n_own), n_own + pmod(xxhash64(node), n_guest)) AS block",
        """explode(sequence(if(home = bucket AND is_core, n_own, 0),
                            if(home = bucket, n_own + n_guest, n_own) - 1)) AS other""",
    )
    return blocks.selectExpr(
        *candidates.drop("home", "is_core").columns,
        "bucket",
        "least(block, other) * (n_own + n_guest) + greatest(block, other) AS tile",
        "block = other AS is_diagonal",
        "block > other AS is_second",
    )
