"""Entry points that build plans and their components from a data directory.

Complete plans are written to ``output_dir``, which must not exist yet, then read back and returned. If it
is omitted, they are written to a scratch directory that is kept for the lifetime of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantbook.plans import (
    apply,
    audit,
    batch,
    clone,
    impact,
    mappings,
    ownership,
    preflight,
    reconcile,
    removal,
    requests,
    restore,
    scripts,
    tracing,
)
from grantbook.plans import statements as kinds
from grantbook.scratch import materialize
from grantbook.sources.tables import Catalog, DataDir, History, read_requests


def resolve_snapshot(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve the snapshot and destination of each apply or restore request."""
    return requests.resolve_snapshot(
        History.read(spark, data_dir).headers, read_requests(spark, data_dir)
    )


def parse_user_mappings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the mapping documents of apply requests into entries, flagging invalid documents."""
    return mappings.parse_user_mappings(read_requests(spark, data_dir))


def resolve_principal_map(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map the users and roles in each apply request's snapshot to their destination names."""
    return batch.resolve_principal_map(_load_apply_batch(spark, data_dir))


def script_create_logins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that create missing logins; a missing password hash or SID is reported in ``status``."""
    return kinds.render_statements(
        _load_apply_batch(spark, data_dir), kinds.CREATE_LOGIN
    )


def script_disable_logins(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements to disable logins that were disabled at capture time."""
    return _script_statements(spark, data_dir, kinds.DISABLE_LOGIN)


def script_repair_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that remap orphaned SQL-authenticated users to their logins."""
    return _script_statements(spark, data_dir, kinds.REPAIR_USER)


def script_create_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that create missing database users."""
    return _script_statements(spark, data_dir, kinds.CREATE_USER)


def script_create_roles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that create missing database roles."""
    return _script_statements(spark, data_dir, kinds.CREATE_ROLE)


def script_create_app_roles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that create missing application roles, with a placeholder for the password."""
    return _script_statements(spark, data_dir, kinds.CREATE_APP_ROLE)


def script_role_assignments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate statements that add role memberships for users and roles."""
    return _script_statements(spark, data_dir, kinds.ADD_ROLE_MEMBER)


def script_object_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate GRANT, DENY and REVOKE statements for objects and columns."""
    return _script_statements(spark, data_dir, kinds.OBJECT_GRANT)


def script_schema_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate schema-level GRANT, DENY and REVOKE statements."""
    return _script_statements(spark, data_dir, kinds.SCHEMA_GRANT)


def script_database_permissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate database-level GRANT, DENY and REVOKE statements."""
    return _script_statements(spark, data_dir, kinds.DATABASE_GRANT)


def apply_plan(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write human-readable plans that recreate a snapshot's access."""
    return materialize(
        apply.apply_plan(*_read_history_and_requests(spark, data_dir)), output_dir
    )


def apply_script(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write each apply plan as script parts and return one assembled script per request."""
    parts = scripts.build_script_parts(
        apply.apply_plan(*_read_history_and_requests(spark, data_dir))
    )
    return scripts.assemble_scripts(materialize(parts, output_dir))


def executable_statements(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the apply plans as individually executable statements."""
    return materialize(
        apply.executable_statements(*_read_history_and_requests(spark, data_dir)),
        output_dir,
    )


def clone_targets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the online databases where each clone request's source user has a role membership."""
    return clone.find_clone_targets(*_read_all_inputs(spark, data_dir))


def clone_plan(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the plans that clone an existing user's access to a new user across a server."""
    return materialize(clone.clone_plan(*_read_all_inputs(spark, data_dir)), output_dir)


def schema_ownership_resets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the schemas that must be reassigned to dbo before their owners can be dropped."""
    return removal.schema_ownership_resets(Catalog.read(spark, data_dir))


def droppable_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the principals that removing all users would drop from each database."""
    return removal.droppable_users(Catalog.read(spark, data_dir))


def protected_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the user names protected from removal on each server."""
    return removal.protected_users(Catalog.read(spark, data_dir))


def login_footprint(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the databases that contain the user of each login removal request."""
    return removal.find_login_databases(
        Catalog.read(spark, data_dir), read_requests(spark, data_dir)
    )


def remove_all_users_plan(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the plans that remove all users from a database."""
    plan = removal.remove_all_users_plan(
        Catalog.read(spark, data_dir), read_requests(spark, data_dir)
    )
    return materialize(plan, output_dir)


def remove_login_plan(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the plans that drop a user from all databases of a server, and then its login."""
    plan = removal.remove_login_plan(
        Catalog.read(spark, data_dir), read_requests(spark, data_dir)
    )
    return materialize(plan, output_dir)


def restore_plan(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the plans that reset a database's access to a snapshot."""
    return materialize(
        restore.restore_plan(*_read_all_inputs(spark, data_dir)), output_dir
    )


def pending_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the principals and entitlements that each apply request would add to its destination."""
    return impact.find_pending_changes(*_read_all_inputs(spark, data_dir))


def apply_preflight(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each apply request's changes that would fail at the destination, with the reason."""
    return preflight.run_preflight_checks(*_read_all_inputs(spark, data_dir))


def restore_losses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the users and schema ownerships that each restore request would permanently remove."""
    return impact.find_restore_losses(*_read_all_inputs(spark, data_dir))


def blocked_removals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the schemas and objects whose ownership blocks a removal or restore, with statements to reassign them to dbo."""
    return ownership.find_blocked_removals(*_read_all_inputs(spark, data_dir))


def clone_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the databases where each clone request would not copy the source user's access."""
    return impact.find_clone_gaps(*_read_all_inputs(spark, data_dir))


def access_at_request_time(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the access of each clone or removal request's user as of the request time."""
    return audit.get_access_at_request_time(
        *_read_history_and_requests(spark, data_dir)
    )


def removal_follow_up(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the accounts that still existed after their removal was requested."""
    return audit.find_incomplete_removals(*_read_history_and_requests(spark, data_dir))


def trace_changes_to_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each recorded access change to the request that explains it, if any."""
    return tracing.trace_changes_to_requests(
        *_read_history_and_requests(spark, data_dir)
    )


def revived_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the offboarded accounts that each apply or restore request would reprovision."""
    return audit.find_reprovisioned_users(*_read_all_inputs(spark, data_dir))


def offboarding_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the renamed users and linked logins that each login removal request would miss."""
    return impact.find_offboarding_gaps(
        Catalog.read(spark, data_dir), read_requests(spark, data_dir)
    )


def revoke_surplus_plan(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the plans that revoke access granted since each database's latest usable snapshot."""
    plan = reconcile.revoke_surplus_plan(
        Catalog.read(spark, data_dir), History.read(spark, data_dir)
    )
    return materialize(plan, output_dir)


def restore_server_plan(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the plans that restore the server roles and grants lost since each server's latest snapshot."""
    plan = reconcile.restore_server_plan(
        Catalog.read(spark, data_dir), History.read(spark, data_dir)
    )
    return materialize(plan, output_dir)


def repair_orphans_plan(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write the plans that remap orphaned users to logins with the same name."""
    return materialize(
        reconcile.repair_orphans_plan(Catalog.read(spark, data_dir)), output_dir
    )


def _read_history_and_requests(
    spark: SparkSession, data_dir: DataDir
) -> tuple[History, DataFrame]:
    return History.read(spark, data_dir), read_requests(spark, data_dir)


def _read_all_inputs(
    spark: SparkSession, data_dir: DataDir
) -> tuple[Catalog, History, DataFrame]:
    return Catalog.read(spark, data_dir), *_read_history_and_requests(spark, data_dir)


def _load_apply_batch(spark: SparkSession, data_dir: DataDir) -> batch.TaskBatch:
    return apply.build_apply_batch(*_read_history_and_requests(spark, data_dir))


def _script_statements(
    spark: SparkSession, data_dir: DataDir, kind: kinds.Statement
) -> DataFrame:
    return kinds.render_statements(_load_apply_batch(spark, data_dir), kind).drop(
        "status"
    )
