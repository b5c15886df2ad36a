"""Streaming queries over incoming access requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grantbook.functions.expressions import aggregate, name_key, union_all
from grantbook.functions.joins import join_on, salted_join
from grantbook.plans.apply import executable_statements
from grantbook.plans.requests import DATABASE_KEY_EXPR, filter_by_request_type
from grantbook.scratch import materialize
from grantbook.session import run_concurrently
from grantbook.sources.keyed import KeyedStore
from grantbook.sources.store import TableStore
from grantbook.sources.tables import History
from grantbook.streaming.runner import StreamConfig, read_input_stream, start

_REMOVAL_REQUEST_TYPES = "('remove_login', 'remove_all_users', 'restore')"
_SLOT = ("server_name", "slot")
_BURST = ("server_name", "first_at")
_TARGET_KEYS = ("server_name", "database_key")


def open_apply_plans(spark: SparkSession, folder: str) -> TableStore:
    """Open the store for the ``plans`` table."""
    schema = """request_id bigint, server_name string, database_name string, seq bigint, section string,
                statement string, status string"""
    return TableStore(spark, folder, {"plans": schema})


def process_apply_requests(
    store: TableStore,
    request_inbox: str,
    read_history: Callable[[], History],
    config: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Append the executable statements for each apply request, planned from the history as of processing time."""

    def append_plans(requests: DataFrame) -> dict[str, list[str]]:
        return {
            "plans": store.stage_append(
                "plans", executable_statements(read_history(), requests)
            )
        }

    requests = read_input_stream(store.spark, request_inbox, "access_requests", config)
    return start(filter_by_request_type(requests, "apply"), store, append_plans, config)


def open_request_bursts(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store for the ``bursts`` table and the ``slots`` table it is derived from."""
    burst_schema = "server_name string, first_at timestamp_ntz, last_at timestamp_ntz, n_requests bigint, n_removals bigint"
    schemas = {"bursts": burst_schema, "slots": f"{burst_schema}, slot bigint"}
    return KeyedStore(spark, folder, schemas, {"bursts": _BURST, "slots": _SLOT})


def detect_request_bursts(
    store: KeyedStore,
    request_inbox: str,
    config: StreamConfig = StreamConfig(),
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Track bursts per server: runs of two or more requests, each within ``gap_minutes`` of the previous one.

    Requests are counted per server and slot, a tumbling window of that length. All requests in a slot belong to
    the same burst, so bursts are built by merging slots, whose count is bounded by elapsed time regardless of load.
    A late request can therefore still merge two bursts, which a session window closed by a watermark would not allow.
    Only the slots and bursts that a batch changes are written.
    """
    slot_expr = f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', requested_at) div {gap_minutes} AS slot"
    slots = aggregate(
        read_input_stream(store.spark, request_inbox, "access_requests", config),
        ["server_name", slot_expr],
        first_at="min(requested_at)",
        last_at="max(requested_at)",
        n_requests="count(*)",
        n_removals=f"count_if(request_type IN {_REMOVAL_REQUEST_TYPES})",
    )

    def stage_bursts(updated_slots: DataFrame) -> dict[str, list[str]]:
        servers = updated_slots.select("server_name")
        unchanged_slots = join_on(
            store.look_up("slots", servers), updated_slots, _SLOT, "anti"
        )
        old_bursts = store.look_up("bursts", servers)
        new_bursts = materialize(
            _merge_slots_into_bursts(
                unchanged_slots.unionByName(updated_slots), gap_minutes
            ).select(old_bursts.columns)
        )
        return store.stage_changes(
            "bursts",
            new_bursts.subtract(old_bursts),
            removed=join_on(old_bursts, new_bursts, _BURST, "anti"),
        )

    def upsert(updated_slots: DataFrame) -> dict[str, list[str]]:
        staged = run_concurrently(
            store.spark,
            lambda: stage_bursts(updated_slots),
            lambda: store.stage_changes("slots", updated_slots),
        )
        return staged[0] | staged[1]

    return start(slots, store, upsert, config)


def _merge_slots_into_bursts(slots: DataFrame, gap_minutes: int) -> DataFrame:
    window_spec = "OVER (PARTITION BY server_name ORDER BY slot)"
    sessionized = slots.selectExpr(
        "*",
        f"first_at > lag(last_at) {window_spec} + INTERVAL {gap_minutes} MINUTES AS is_after_pause",
    ).selectExpr("*", f"count_if(is_after_pause) {window_spec} AS burst")
    bursts = aggregate(
        sessionized,
        ["server_name", "burst"],
        first_at="min(first_at)",
        last_at="max(last_at)",
        n_requests="sum(n_requests)",
        n_removals="sum(n_removals)",
    )
    return bursts.where("n_requests > 1")


def open_request_confirmations(spark: SparkSession, folder: str) -> TableStore:
    """Open the store for ``confirmations`` and ``events`` (ingested requests and headers, clustered by day)."""
    schemas = {
        "confirmations": """request_id bigint, server_name string, requested_at timestamp_ntz,
                            snapshot_id bigint, capture_date timestamp_ntz""",
        "events": """day_number bigint, server_name string, database_key string, happened_at timestamp_ntz,
                     request_id bigint, snapshot_id bigint""",
    }
    return TableStore(spark, folder, schemas)


def confirm_requests(
    store: TableStore,
    request_inbox: str,
    header_inbox: str,
    config: StreamConfig = StreamConfig(),
    within_days: int = 7,
) -> StreamingQuery:
    """Match each request that changes a database with the next snapshot of that database.

    The snapshot is null until one captured in the next ``within_days`` arrives, and an earlier one that arrives
    late replaces it. A stream-stream outer join can do neither without dropping late rows, so both
    streams feed a single events table, and each batch recomputes the matches for the requests it may affect.
    """
    target_database_expr = "if(request_type = 'apply', coalesce(destination_database, database_name), database_name)"
    requests = read_input_stream(store.spark, request_inbox, "access_requests", config)
    requests = filter_by_request_type(
        requests, "apply", "restore", "remove_all_users"
    ).selectExpr(
        "server_name",
        f"{name_key(target_database_expr)} AS database_key",
        "requested_at AS happened_at",
        "request_id",
    )
    headers = read_input_stream(
        store.spark, header_inbox, "snapshot_headers", config
    ).selectExpr(
        "server_name", DATABASE_KEY_EXPR, "capture_date AS happened_at", "snapshot_id"
    )

    def upsert(new_events: DataFrame) -> dict[str, list[str]]:
        new_events = new_events.selectExpr(
            "*", "bigint(unix_date(to_date(happened_at))) AS day_number"
        )
        event_segments = store.stage_merge("events", new_events)
        day_range_expr = (
            f"sequence(day_number - {within_days}, day_number + {within_days})"
        )
        days = (
            new_events.select("day_number")
            .distinct()
            .selectExpr(f"explode({day_range_expr}) AS day_number")
        )
        time_bounds = aggregate(
            new_events,
            _TARGET_KEYS,
            since=f"min(happened_at) - INTERVAL {within_days} DAYS",
            until=f"max(happened_at) + INTERVAL {within_days} DAYS",
            latest="max(happened_at)",
        )
        candidate_events = join_on(
            store.read_near("events", days, event_segments), time_bounds, _TARGET_KEYS
        ).where("happened_at BETWEEN since AND if(request_id IS NULL, until, latest)")
        confirmation_segments = store.stage_merge(
            "confirmations",
            _match_next_snapshot(candidate_events, within_days),
            ["request_id"],
        )
        return {"events": event_segments, "confirmations": confirmation_segments}

    return start(union_all([requests, headers]), store, upsert, config)


def _match_next_snapshot(events: DataFrame, within_days: int) -> DataFrame:
    """Find each request's next snapshot, joining to all same-day snapshots but only the first of each later day."""
    day_expr = "to_date(happened_at) AS day"
    requests = events.where("request_id IS NOT NULL").selectExpr(
        *_TARGET_KEYS, day_expr, "request_id", "happened_at AS requested_at"
    )
    headers = events.where("snapshot_id IS NOT NULL").selectExpr(
        *_TARGET_KEYS,
        day_expr,
        "struct(happened_at AS capture_date, snapshot_id) AS header",
    )
    lookahead_headers = aggregate(
        headers, [*_TARGET_KEYS, "day"], header="min(header)"
    ).selectExpr(
        *_TARGET_KEYS,
        f"explode(sequence(day - {within_days}, day - 1)) AS day",
        "header",
    )
    matches = salted_join(
        requests, headers.union(lookahead_headers), [*_TARGET_KEYS, "day"]
    ).where(
        f"header.capture_date > requested_at AND header.capture_date <= requested_at + INTERVAL {within_days} DAYS"
    )
    request_columns = ["request_id", "server_name", "requested_at"]
    return aggregate(
        union_all([requests, matches]), request_columns, header="min(header)"
    ).selectExpr(*request_columns, "header.*")
