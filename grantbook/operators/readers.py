"""Count the readers of every live object without enumerating (user, object) pairs.

One member of ``db_datareader`` reads every object, and one grant to ``public`` applies to every user, so
the number of pairs is quadratic in the size of a database. The result is built from partial counts instead:

* A user's access state (``standing``) on a securable is a bitmask of allowed and denied. Rules only set bits.
* Users are counted by their database-level access state. A schema or object rule then produces *deltas*
  on that securable: -1 for the user's old state and +1 for the new one. An object's count is the
  database-level count plus the deltas of its schema and its own.
* Users that share the same large roles form a ``cohort``. A large role's rule is applied to cohort counts,
  so it is never expanded to individual members.
* Objects in a schema that have the same large-role rules, or none, share one representative (``model``).
  Cohort deltas are computed once per representative, so other objects only add the cost of their own rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from grantbook.functions.expressions import aggregate, set_fingerprint, union_all
from grantbook.functions.joins import join_on, salted_join
from grantbook.operators.privileges import with_sources
from grantbook.scratch import materialize
from grantbook.sources.schemas import DATABASE, FIRST_ORDINARY_PRINCIPAL
from grantbook.sources.tables import Catalog

_ALLOWED, _DENIED = 1, 2

_TARGET_KEY = (*DATABASE, "class_desc", "major_id")
_SOURCE_KEY = (*DATABASE, "source")
_USER_KEY = (*DATABASE, "principal_id")
_OBJECT_COLUMNS = (*DATABASE, "object_id", "object_name")
_REPRESENTATIVE_KEY = (*DATABASE, "model")
_DATABASE_TARGET_EXPRS = ("'DATABASE' AS class_desc", "0L AS major_id")
_PARENT_TARGETS_EXPR = (
    "stack(2, 'DATABASE', 0L, 'SCHEMA', schema_id) AS (class_desc, major_id)"
)
_COVERING_TARGETS_EXPR = """stack(3, 'DATABASE', 0L, 'SCHEMA', schema_id, 'OBJECT_OR_COLUMN', object_id)
                       AS (class_desc, major_id)"""


def object_readers(catalog: Catalog, large_role_size: int = 64) -> DataFrame:
    """Count, per object, the users who can select from it (``n_readers``) or are blocked by a deny (``n_blocked``).

    ``large_role_size`` only affects the execution strategy; the counts are exact for any value.
    """
    objects = catalog.securables("OBJECT").selectExpr(
        *DATABASE, "major_id AS object_id", "name AS object_name", "schema_id"
    )
    objects = objects.distinct()
    rules = materialize(_rules(catalog))
    sources = materialize(_get_rule_sources(catalog, rules, large_role_size))
    cohort_expr = set_fingerprint(["source"], "is_large")
    users = materialize(
        aggregate(
            sources, _USER_KEY, standing="bit_or(database_bits)", cohort=cohort_expr
        )
    )
    scoped_rules = rules.where("class_desc <> 'DATABASE'")
    user_rules = join_on(sources.where("NOT is_large"), scoped_rules, _SOURCE_KEY)
    cohort_counts = materialize(_count_users_by_cohort(users, user_rules, objects))

    cohorts = (
        join_on(sources.where("is_large"), users, _USER_KEY)
        .selectExpr(*_SOURCE_KEY, "cohort")
        .distinct()
    )
    large_role_rules = join_on(
        scoped_rules, sources.where("is_large"), _SOURCE_KEY, "semi"
    )
    objects = materialize(_with_representative(objects, large_role_rules))
    object_targets = objects.selectExpr("*", _COVERING_TARGETS_EXPR)
    representative_rules = join_on(
        object_targets.where("object_id = model"), large_role_rules, _TARGET_KEY
    )
    cohort_rules = salted_join(cohorts, representative_rules, _SOURCE_KEY)
    cohort_masks = materialize(
        aggregate(
            cohort_rules,
            [*_REPRESENTATIVE_KEY, "schema_id", "cohort"],
            bits="bit_or(bits)",
        )
    )

    parent_deltas = _moves(
        join_on(
            cohort_masks.selectExpr("*", _PARENT_TARGETS_EXPR),
            cohort_counts,
            [*_TARGET_KEY, "cohort"],
        )
    )
    inherited_deltas = join_on(
        objects,
        aggregate(parent_deltas, [*_REPRESENTATIVE_KEY, "standing"], n="sum(n)"),
        _REPRESENTATIVE_KEY,
    )
    object_counts = join_on(
        object_targets.where("class_desc = 'OBJECT_OR_COLUMN'"),
        cohort_counts,
        _TARGET_KEY,
    )
    object_deltas = _moves(
        join_on(
            object_counts,
            cohort_masks.drop("schema_id"),
            [*_REPRESENTATIVE_KEY, "cohort"],
        )
    )

    totals = aggregate(cohort_counts, [*_TARGET_KEY, "standing"], n="sum(n)")
    return aggregate(
        union_all(
            [
                join_on(object_targets, totals, _TARGET_KEY, "left"),
                inherited_deltas,
                object_deltas,
            ]
        ),
        _OBJECT_COLUMNS,
        n_readers=f"sum(if(standing = {_ALLOWED}, n, 0))",
        n_blocked=f"sum(if(standing = {_ALLOWED | _DENIED}, n, 0))",
    )


def _rules(catalog: Catalog) -> DataFrame:
    """Return the access bitmask (``bits``) per source and target, derived from grants, denies and fixed roles."""
    explicit_rules = catalog.permissions.where(
        """database_name IS NOT NULL AND permission_name IN ('SELECT', 'CONTROL') AND state IN ('G', 'W', 'D')
           AND (class_desc IN ('DATABASE', 'SCHEMA') OR (class_desc = 'OBJECT_OR_COLUMN' AND minor_id = 0))"""
    ).selectExpr(
        *DATABASE,
        "grantee_principal_id AS source",
        "class_desc",
        "if(class_desc = 'DATABASE', 0, major_id) AS major_id",
        f"if(state = 'D', {_DENIED}, {_ALLOWED}) AS bits",
    )
    fixed_roles = catalog.database_principals.where(
        "name IN ('db_owner', 'db_datareader', 'db_denydatareader')"
    )
    fixed_roles = fixed_roles.selectExpr(
        *DATABASE,
        "principal_id",
        *_DATABASE_TARGET_EXPRS,
        f"if(name = 'db_denydatareader', {_DENIED}, {_ALLOWED})",
    )
    return aggregate(
        explicit_rules.union(fixed_roles), [*_TARGET_KEY, "source"], bits="bit_or(bits)"
    )


def _get_rule_sources(
    catalog: Catalog, rules: DataFrame, large_role_size: int
) -> DataFrame:
    """Return each user's permission sources that have at least one rule."""
    users = catalog.database_principals.where(
        f"type IN ('S', 'U', 'G') AND principal_id >= {FIRST_ORDINARY_PRINCIPAL}"
    )
    sources = with_sources(catalog, users.selectExpr(*_USER_KEY))
    source_summary = aggregate(
        rules,
        _SOURCE_KEY,
        database_bits="bit_or(if(class_desc = 'DATABASE', bits, 0))",
        has_narrow_rules="bool_or(class_desc <> 'DATABASE')",
    )
    source_summary = join_on(
        source_summary,
        aggregate(sources, _SOURCE_KEY, n_members="count(*)"),
        _SOURCE_KEY,
    ).selectExpr(
        *_SOURCE_KEY,
        "database_bits",
        f"has_narrow_rules AND n_members >= {large_role_size} AS is_large",
    )
    return join_on(sources, source_summary, _SOURCE_KEY)


def _with_representative(objects: DataFrame, large_role_rules: DataFrame) -> DataFrame:
    """Add ``model`` to each object: the lowest object id in its schema with the same ``large_role_rules``."""
    fingerprints = aggregate(
        large_role_rules.where("class_desc = 'OBJECT_OR_COLUMN'"),
        [*DATABASE, "major_id AS object_id"],
        pattern=set_fingerprint(["source", "bits"]),
    )
    fingerprinted = join_on(objects, fingerprints, [*DATABASE, "object_id"], "left")
    group_key = [*DATABASE, "schema_id", "pattern"]
    return join_on(
        fingerprinted,
        aggregate(fingerprinted, group_key, model="min(object_id)"),
        group_key,
    )


def _count_users_by_cohort(
    users: DataFrame, user_rules: DataFrame, objects: DataFrame
) -> DataFrame:
    """Sum database-level user counts and the deltas from ``user_rules`` by cohort, target and access state."""
    user_masks = aggregate(
        user_rules, [*_TARGET_KEY, "principal_id"], bits="bit_or(bits)"
    )
    object_schemas = objects.selectExpr(
        *DATABASE,
        "'OBJECT_OR_COLUMN' AS class_desc",
        "object_id AS major_id",
        "schema_id",
    )
    schema_masks = user_masks.where("class_desc = 'SCHEMA'").selectExpr(
        *_USER_KEY, "major_id AS schema_id", "bits AS schema_bits"
    )
    user_masks = join_on(
        join_on(user_masks, object_schemas, _TARGET_KEY, "left"),
        schema_masks,
        [*_USER_KEY, "schema_id"],
        "left",
    )
    user_masks = join_on(user_masks, users, _USER_KEY).selectExpr(
        *_TARGET_KEY,
        "cohort",
        "standing | coalesce(schema_bits, 0) AS standing",
        "bits",
        "1L AS n",
    )
    base_counts = users.selectExpr(
        *DATABASE, *_DATABASE_TARGET_EXPRS, "cohort", "standing", "1L AS n"
    )
    return aggregate(
        union_all([base_counts, _moves(user_masks)]),
        [*_TARGET_KEY, "cohort", "standing"],
        n="sum(n)",
    )


def _moves(rows: DataFrame) -> DataFrame:
    """Expand each row into two count deltas: ``-n`` for ``standing`` and ``+n`` for ``standing | bits``."""
    return rows.selectExpr(
        "* EXCEPT (standing, n)",
        "stack(2, standing, -n, standing | bits, n) AS (standing, n)",
    )
