"""Detect changes between consecutive snapshots of a database.

Snapshots are full copies, so nearly every row duplicates one from the previous night. :func:`find_transitions`
reduces them to the few positions where an item is added or removed; the reports build on those transitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from grantbook import limits
from grantbook.functions.bundles import bundle_by_key, split_bundle
from grantbook.functions.expressions import (
    aggregate,
    pack_columns,
    union_all,
    unpack_columns,
)
from grantbook.functions.joins import join_on
from grantbook.functions.numbering import number_rows
from grantbook.functions.partitions import spread
from grantbook.operators.reports import get_entitlements
from grantbook.operators.snapshots import (
    build_timeline,
    drop_failed_captures,
    with_header,
)
from grantbook.scratch import materialize
from grantbook.sources.schemas import (
    DATABASE,
    FACT_TABLES,
    GRANT,
    HEADER_COLUMNS,
    column_names,
)
from grantbook.sources.tables import History

_BITMAP_BLOCK_SIZE = 62
_POSITION_KEY = (*DATABASE, "position")
# Most transitions only mark the start or the end of a database's history.
_HAS_PREVIOUS_SNAPSHOT = "position BETWEEN 2 AND last_position"


def find_transitions(
    facts: DataFrame, snapshots: DataFrame, item: Sequence[str]
) -> DataFrame:
    """Return the :func:`build_timeline` positions at which an ``item`` is added (``is_held``) or removed.

    An item in a database's first snapshot is added at position 1, and one in its last snapshot is
    removed at ``last_position + 1``, so additions and removals always alternate.
    """
    return unpack_columns(
        _find_packed_transitions(_pack_items(facts, item), snapshots).drop("part"),
        "item",
        item,
    )


def _pack_items(facts: DataFrame, item: Sequence[str]) -> DataFrame:
    return facts.selectExpr("snapshot_id", f"{pack_columns(item)} AS item")


def _find_packed_transitions(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find transitions with each ``item`` packed into one string, partitioned by database and ``part``.

    The snapshots containing an item are encoded as a bitmap in a long, 62 positions per block. This
    needs one aggregation and no sort or self-join of the facts. Bit 0 duplicates the last position of the
    previous block, so that every position can be compared with its predecessor.
    """
    occurrences = _partition_by_database(facts, snapshots).selectExpr(
        "*",
        f"explode(sequence((position - 1) div {_BITMAP_BLOCK_SIZE}, position div {_BITMAP_BLOCK_SIZE})) AS block",
    )
    group_key = [*DATABASE, "part", "item", "last_position"]
    bitmaps = aggregate(
        occurrences,
        [*group_key, "block"],
        held=f"bit_or(shiftleft(1L, int(position - block * {_BITMAP_BLOCK_SIZE})))",
    )
    last_bit_expr = f"least(int(log2(held)) + 2, {_BITMAP_BLOCK_SIZE})"
    return (
        bitmaps.selectExpr("*", f"explode(sequence(1, {last_bit_expr})) AS bit")
        .where("bit_get(held, bit) <> bit_get(held, bit - 1)")
        .selectExpr(
            *group_key,
            f"block * {_BITMAP_BLOCK_SIZE} + bit AS position",
            "bit_get(held, bit) = 1 AS is_held",
        )
    )


def _partition_by_database(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add snapshot positions and co-locate all occurrences of an ``item`` within a database in one partition.

    A database's snapshots are scattered across the input, so map-side aggregation would only waste memory. Each
    snapshot's items are shuffled in bundles, first for the header join and then by database. Only the bundles
    of large databases are exploded in between, so that their items can be hashed into parts.
    """
    row_counts = aggregate(facts, ["snapshot_id"], n_rows="count(*)")
    snapshots_with_counts = join_on(snapshots, row_counts, ["snapshot_id"], "left")
    database_stats = aggregate(
        snapshots_with_counts,
        DATABASE,
        n_rows="sum(n_rows)",
        last_position="max(position)",
    )
    snapshots_with_stats = materialize(join_on(snapshots, database_stats, DATABASE))
    n_rows = (
        snapshots_with_stats.where("position = 1")
        .selectExpr("coalesce(sum(n_rows), 0)")
        .first()[0]
    )
    n_parts_expr = f"1 + 10 * n_rows div {limits.ROWS_PER_TASK.for_session_of(facts)}"
    bundles = with_header(
        bundle_by_key(facts, "snapshot_id", "item"), snapshots_with_stats
    ).selectExpr(
        *_POSITION_KEY,
        "last_position",
        f"{n_parts_expr} AS n_parts",
        f"explode(if({n_parts_expr} > 1, {split_bundle('item')}, array(item))) AS item",
    )
    bucketed = bundles.selectExpr(
        "* EXCEPT (n_parts)", "pmod(xxhash64(item), n_parts) AS part"
    )
    return spread(bucketed, [*DATABASE, "part"], n_rows).selectExpr(
        "* EXCEPT (item)", f"explode({split_bundle('item')}) AS item"
    )


def build_grant_timeline(history: History) -> DataFrame:
    """Build the timeline of snapshots that contain at least one grant."""
    return build_timeline(drop_failed_captures(history).headers)


def snapshot_changes(history: History) -> DataFrame:
    """Return the audit trail of grants ``added`` or ``removed`` between consecutive snapshots."""
    snapshots = build_grant_timeline(history)
    return _build_audit_trail(
        find_transitions(history.permissions, snapshots, GRANT), snapshots, GRANT
    )


def find_membership_changes(history: History) -> DataFrame:
    """Return the audit trail of role memberships, over the same snapshots as :func:`snapshot_changes`."""
    snapshots = build_grant_timeline(history)
    membership_columns = ("user_name", "role_name")
    return _build_audit_trail(
        find_transitions(history.memberships, snapshots, membership_columns),
        snapshots,
        membership_columns,
    )


def count_changes(history: History) -> DataFrame:
    """Count the grants and roles ``added`` or ``removed`` per principal since the snapshot at ``previous_date``."""
    snapshots = build_grant_timeline(history)
    transitions = find_transitions(
        get_entitlements(history), snapshots, [*GRANT, "role_name"]
    )
    return aggregate(
        _label_changes(transitions, snapshots),
        [*HEADER_COLUMNS, "previous_date", "user_name", "change"],
        n_grants="count(class_desc)",
        n_roles="count(role_name)",
    )


def _label_changes(transitions: DataFrame, snapshots: DataFrame) -> DataFrame:
    previous = snapshots.selectExpr(
        *DATABASE,
        "position + 1 AS position",
        "snapshot_id AS previous_snapshot_id",
        "capture_date AS previous_date",
    )
    changes = join_on(
        transitions.where(_HAS_PREVIOUS_SNAPSHOT),
        join_on(snapshots, previous, _POSITION_KEY),
        _POSITION_KEY,
    )
    return changes.selectExpr("*", "if(is_held, 'added', 'removed') AS change")


def _build_audit_trail(
    transitions: DataFrame, snapshots: DataFrame, item: Sequence[str]
) -> DataFrame:
    return _label_changes(transitions, snapshots).selectExpr(
        *DATABASE,
        "previous_snapshot_id",
        "snapshot_id",
        "capture_date",
        "change",
        *item,
    )


def find_grant_runs(history: History, snapshots: DataFrame) -> DataFrame:
    """Return each run of consecutive ``snapshots`` containing a grant, from ``position`` to ``end_position``.

    The end is exclusive, and ``first_position`` is the start of the grant's first run. Each window
    partition contains only one grant's transitions within one database.
    """
    window_spec = (
        f"OVER (PARTITION BY {', '.join(DATABASE)}, part, item ORDER BY position)"
    )
    transitions = _find_packed_transitions(
        _pack_items(history.permissions, GRANT), snapshots
    ).selectExpr(
        "*",
        f"lead(position) {window_spec} AS end_position",
        f"min(position) {window_spec} AS first_position",
    )
    return unpack_columns(
        transitions.where("is_held").drop("is_held", "part"), "item", GRANT
    )


def grant_validity_periods(history: History) -> DataFrame:
    """Collapse the history to one row per grant validity period; ``valid_to`` is null for current grants."""
    snapshots = build_grant_timeline(history)
    end_dates = snapshots.selectExpr(
        *DATABASE, "position AS end_position", "capture_date AS valid_to"
    )
    runs = materialize(find_grant_runs(history, snapshots))
    # Most runs are still open and need no end date lookup.
    closed_runs = join_on(
        runs.where("end_position <= last_position"),
        end_dates,
        [*DATABASE, "end_position"],
    )
    periods = union_all([runs.where("end_position > last_position"), closed_runs])
    return join_on(periods, snapshots, _POSITION_KEY).selectExpr(
        *DATABASE,
        *GRANT,
        "snapshot_id AS first_snapshot_id",
        "capture_date AS valid_from",
        "valid_to",
        "end_position - position AS n_snapshots",
    )


def find_unchanged_snapshots(history: History) -> DataFrame:
    """Return snapshots whose facts equal their predecessor's, with the original snapshot's ID and a row count.

    Rows are compared by value, not by checksum.
    """
    snapshots = build_timeline(history.headers)
    facts = union_all(
        _pack_items(history.table(table), [str(table_index), *column_names(schema)[1:]])
        for table_index, (table, schema) in enumerate(FACT_TABLES.items())
    )
    changes = _find_packed_transitions(facts, snapshots).where(_HAS_PREVIOUS_SNAPSHOT)
    unchanged = join_on(snapshots.where("position > 1"), changes, _POSITION_KEY, "anti")
    # Gaps and islands: position minus row number is constant within a consecutive run, so it identifies the run.
    unchanged = number_rows(unchanged, DATABASE, ["position"], "nth").selectExpr(
        "*", "position - nth AS run"
    )
    run_key = [*DATABASE, "run"]
    originals = join_on(
        aggregate(unchanged, run_key, position="min(position) - 1"),
        snapshots,
        _POSITION_KEY,
    )
    unchanged = join_on(
        unchanged,
        originals.selectExpr(*run_key, "snapshot_id AS same_as_snapshot_id"),
        run_key,
    )
    row_counts = aggregate(facts, ["snapshot_id"], n_rows="count(*)")
    return join_on(unchanged, row_counts, ["snapshot_id"], "left").selectExpr(
        *HEADER_COLUMNS, "same_as_snapshot_id", "coalesce(n_rows, 0) AS n_rows"
    )


def find_credential_changes(history: History) -> DataFrame:
    """Find changes to a login's password, SID or disabled status across the snapshots of all databases.

    Password hashes are rehashed before being written to the scratch directory and are omitted from the result.
    """
    login_columns = ["server_name", "login_name"]
    login_states = aggregate(
        with_header(history.users, history.headers),
        [*login_columns, "snapshot_id", "capture_date"],
        password="unhex(sha2(max(password_hash), 256))",
        sid="max(sid)",
        is_disabled="count_if(is_disabled) > 0",
    )
    login_states = number_rows(
        login_states, login_columns, ["capture_date", "snapshot_id"], "nth"
    )
    previous_states = login_states.selectExpr(
        *login_columns,
        "nth + 1 AS nth",
        "struct(capture_date, password, sid, is_disabled) AS before",
    )
    return join_on(login_states, previous_states, [*login_columns, "nth"]).selectExpr(
        *login_columns,
        "snapshot_id",
        "capture_date",
        "before.capture_date AS previous_capture_date",
        """explode(array_compact(array(
               if(password <> before.password, 'password_changed', NULL),
               if(sid <> before.sid, 'sid_changed', NULL),
               if(is_disabled <> before.is_disabled, if(is_disabled, 'disabled', 'enabled'), NULL)
           ))) AS change""",
    )
