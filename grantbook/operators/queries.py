"""Entry points that run the operators on a data directory containing each input table as ``<table>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grantbook.defaults import DAYS_TO_KEEP, RUN_TIME
from grantbook.operators import (
    capture,
    changes,
    drift,
    inheritance,
    logins,
    readers,
    reports,
    role_removal,
    roles,
    snapshots,
    statistics,
)
from grantbook.scratch import materialize
from grantbook.sources.tables import Catalog, DataDir, History


def select_databases(
    spark: SparkSession, data_dir: DataDir, include_system: bool = True
) -> DataFrame:
    """Return the databases included in a fleet-wide capture."""
    return capture.select_databases(Catalog.read(spark, data_dir), include_system)


def capture_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live users with their logins; SIDs and password hashes are hex-encoded."""
    return capture.users(Catalog.read(spark, data_dir)).selectExpr(
        "* EXCEPT (sid, password_hash)",
        "hex(sid) AS sid_hex",
        "hex(password_hash) AS password_hash_hex",
    )


def capture_roles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live user-defined database and application roles."""
    return capture.roles(Catalog.read(spark, data_dir))


def capture_role_memberships(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live direct database role memberships, with IDs resolved to names."""
    return capture.role_memberships(Catalog.read(spark, data_dir))


def capture_object_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live object-level and column-level grants, with IDs resolved to names."""
    return capture.get_object_permissions(Catalog.read(spark, data_dir))


def capture_schema_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live schema-level grants, with IDs resolved to names."""
    return capture.get_schema_permissions(Catalog.read(spark, data_dir))


def capture_database_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live database-level grants, with IDs resolved to names."""
    return capture.get_database_permissions(Catalog.read(spark, data_dir))


def capture_server_role_members(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live direct members of server roles."""
    return capture.get_server_role_members(Catalog.read(spark, data_dir))


def capture_server_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live server-level grants for logins, excluding built-in accounts."""
    return capture.server_permissions(Catalog.read(spark, data_dir))


def current_snapshots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest snapshot of each database and server."""
    return snapshots.current_snapshots(History.read(spark, data_dir).headers)


def expired_snapshots(
    spark: SparkSession,
    data_dir: DataDir,
    run_time: datetime = RUN_TIME,
    days_to_keep: int = DAYS_TO_KEEP,
) -> DataFrame:
    """Return the snapshots that a purge at ``run_time`` would remove."""
    return snapshots.find_expired_snapshots(
        History.read(spark, data_dir).headers, run_time, days_to_keep
    )


def snapshot_coverage(
    spark: SparkSession,
    data_dir: DataDir,
    run_time: datetime = RUN_TIME,
    days_to_keep: int = DAYS_TO_KEEP,
) -> DataFrame:
    """Check whether each database can be restored from a recent snapshot."""
    catalog = Catalog.read(spark, data_dir)
    history = History.read(spark, data_dir)
    return snapshots.check_snapshot_coverage(catalog, history, run_time, days_to_keep)


def current_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each principal's login, roles and permissions from the latest snapshot of each database."""
    return reports.current_permissions(History.read(spark, data_dir))


def current_server_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return current server role memberships and server grants, with the recorded start date of each."""
    return reports.get_current_server_permissions(History.read(spark, data_dir))


def access_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count current grants and grantees at the database, server and fleet levels."""
    return reports.access_rollup(History.read(spark, data_dir))


def login_access_review(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each login's access across the fleet."""
    return reports.build_login_access_review(History.read(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the grants added or removed between consecutive snapshots."""
    return changes.snapshot_changes(History.read(spark, data_dir))


def membership_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the role memberships added or removed between consecutive snapshots."""
    return changes.find_membership_changes(History.read(spark, data_dir))


def grant_validity_periods(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write each grant's validity periods to a new table."""
    return materialize(
        changes.grant_validity_periods(History.read(spark, data_dir)), output_dir
    )


def unchanged_snapshots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return snapshots identical to their predecessor, with their row counts."""
    return changes.find_unchanged_snapshots(History.read(spark, data_dir))


def credential_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return changes to each login's password, SID or disabled status."""
    return changes.find_credential_changes(History.read(spark, data_dir))


def orphaned_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return SQL users with no matching login."""
    return logins.find_orphaned_users(Catalog.read(spark, data_dir))


def login_sid_mismatches(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return SQL logins whose SID differs from the most common SID for that login name across servers."""
    return logins.find_login_sid_mismatches(Catalog.read(spark, data_dir))


def linked_login_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group the fleet's logins into identities by shared names and SIDs."""
    return logins.find_linked_login_groups(Catalog.read(spark, data_dir))


def duplicate_roles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return roles with the same grants as another role in their database."""
    return roles.find_duplicate_roles(History.read(spark, data_dir))


def role_drift_across_servers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the differences between each role and the majority of same-named roles on other servers."""
    return roles.find_role_drift_across_servers(History.read(spark, data_dir))


def effective_role_memberships(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each member's direct and inherited roles."""
    return inheritance.resolve_effective_memberships(History.read(spark, data_dir))


def effective_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each user's direct and inherited permissions, with denies taking precedence."""
    return inheritance.resolve_effective_permissions(History.read(spark, data_dir))


def redundant_grants(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return direct grants that the user also inherits from a role."""
    return inheritance.find_redundant_grants(History.read(spark, data_dir))


def role_drop_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the access that each database role's users would lose or gain if the role were dropped."""
    return role_removal.role_drop_impact(History.read(spark, data_dir))


def surplus_access(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return live memberships and grants missing from the latest snapshot."""
    return drift.find_surplus_access(
        Catalog.read(spark, data_dir), History.read(spark, data_dir)
    )


def unrestorable_grants(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return grants in the latest snapshots that cannot be restored."""
    return drift.find_unrestorable_grants(
        Catalog.read(spark, data_dir), History.read(spark, data_dir)
    )


def object_readers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the users who can read each live object and those blocked by a deny."""
    return readers.object_readers(Catalog.read(spark, data_dir))


def approx_distinct_access(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct counts of grantees and of objects with grants, per week and overall."""
    return statistics.approx_distinct_access(History.read(spark, data_dir))


def approx_grant_count_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return approximate quantiles of the number of grants per grantee."""
    return statistics.approx_grant_count_quantiles(History.read(spark, data_dir))


def frequent_grantees(
    spark: SparkSession, data_dir: DataDir, min_share: float = 0.01
) -> DataFrame:
    """Return the most frequent grantee names in the stored history."""
    return statistics.find_frequent_grantees(History.read(spark, data_dir), min_share)
