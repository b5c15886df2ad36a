"""Test the ML jobs: exact counts and invariants against plain Python, and accuracy on held-out data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel

from grantbook import History
from grantbook.defaults import REMOVAL_LEARNING_CUTOFF, ROLE_LEARNING_CUTOFF
from grantbook.definitions import build_definition_query, prepend_definitions
from grantbook.mining import queries, recommendation, removal_risk, similarity
from grantbook.mining.outliers import score_unusual_access
from grantbook.operators.snapshots import filter_history_by_headers
from grantbook.sources.schemas import GRANT, PERMISSION_COLUMNS
from tests.checks import assert_matches_sql, rows, run_duckdb_query
from tests.fleets import day, fill_with_edge_cases

BASE_MEMBERSHIPS_SQL = """
    SELECT DISTINCT server_name, database_name, user_name, role_name
    FROM (SELECT * FROM snapshot_headers WHERE capture_date < '2024-03-01'
          QUALIFY row_number() OVER (
              PARTITION BY server_name, database_name ORDER BY capture_date DESC, snapshot_id DESC) = 1)
    JOIN snapshot_users USING (snapshot_id)
    LEFT JOIN snapshot_memberships USING (snapshot_id, user_name)"""


@pytest.fixture(params=["sample", "odd"])
def data(request, data_root, fleet):
    return (
        str(data_root / "sf0.01")
        if request.param == "sample"
        else fill_with_edge_cases(fleet, seed=2).write()
    )


@pytest.fixture
def is_learnable(data):
    """Return whether accuracy can be tested. The edge-case fleet is random, so it only supports invariant checks."""
    return data.endswith("sf0.01")


def history_before(history, cutoff):
    return filter_history_by_headers(
        history, history.headers.where(f"capture_date < TIMESTAMP_NTZ '{cutoff}'")
    )


def test_mined_roles_are_limited_in_number_and_cover_most_direct_grants(
    spark, data, is_learnable, tmp_path
):
    grants_by_user = defaultdict(set)
    direct_grants_sql = f"""SELECT server_name, database_name, user_name, {", ".join(PERMISSION_COLUMNS)}
                 FROM current_grants SEMI JOIN snapshot_users USING (snapshot_id, user_name)
                 WHERE state IN ('G', 'W') AND class_desc <> 'DATABASE'"""
    for row in run_duckdb_query(data, prepend_definitions(direct_grants_sql))[1]:
        grants_by_user[row[:3]].add(row[3:])
    assignments = rows(queries.mine_roles(spark, data, str(tmp_path / "roles")))
    assert [row[:3] for row in assignments] == sorted(grants_by_user)

    grant_sets_by_group = defaultdict(list)
    user_counts = Counter(user[:2] for user in grants_by_user)
    for row in assignments:
        grant_sets_by_group[(*row[:2], row[4])].append(grants_by_user[row[:3]])
    expected_roles = {
        group: {
            grant
            for grant in set().union(*grant_sets)
            if 2 * sum(grant in grants for grants in grant_sets) > len(grant_sets)
        }
        for group, grant_sets in grant_sets_by_group.items()
    }
    for server, db, user, n_items, group_id, n_covered, n_extra in assignments:
        user_grants, role_grants = (
            grants_by_user[server, db, user],
            expected_roles[server, db, group_id],
        )
        assert 1 <= group_id <= (user_counts[server, db] + 3) // 4
        assert (n_items, n_covered, n_extra) == (
            len(user_grants),
            len(user_grants & role_grants),
            len(role_grants - user_grants),
        )
    stored_rows = rows(
        spark.read.parquet(str(tmp_path / "roles")),
        "server_name",
        "database_name",
        "group_id",
        *PERMISSION_COLUMNS,
    )
    assert Counter(stored_rows) == Counter(
        (*group, *grant)
        for group, role_grants in expected_roles.items()
        for grant in role_grants
    )
    if is_learnable:
        assert sum(row[5] - row[6] for row in assignments) >= 0.7 * sum(
            row[3] for row in assignments
        )


def test_role_mining_separates_teams_despite_grant_shared_by_all_users(spark, fleet):
    for snapshot_id in range(10):
        fleet.header(snapshot_id, day(1), f"db{snapshot_id}")
        for user_index in range(40):
            fleet.user(snapshot_id, f"u{user_index}")
            for table in [
                f"calendar{snapshot_id}",
                *(f"team{user_index // 5}_{n}" for n in range(5)),
            ]:
                fleet.grant(snapshot_id, f"u{user_index}", "SELECT", "sales", table)
    assert set(
        rows(queries.mine_roles(spark, fleet.write()), "n_covered", "n_extra")
    ) == {(6, 0)}


def test_role_recommendations_predict_most_new_memberships(spark, data, is_learnable):
    roles_by_user = defaultdict(set)
    roles_by_db = defaultdict(set)
    for *user, role in run_duckdb_query(data, BASE_MEMBERSHIPS_SQL)[1]:
        roles_by_user[tuple(user)] |= {role} - {None}
        roles_by_db[tuple(user[:2])] |= {role} - {None}
    recommendations = defaultdict(list)
    for server, db, user, *ranked_role in rows(queries.recommend_roles(spark, data)):
        recommendations[server, db, user].append(ranked_role)

    assert set(recommendations) <= set(roles_by_user)
    for user in roles_by_user:
        candidates = roles_by_db[user[:2]] - roles_by_user[user]
        assert [rank for rank, _, _ in recommendations[user]] == [1, 2][
            : len(candidates)
        ]
        assert len({role for _, role, _ in recommendations[user]} & candidates) == len(
            recommendations[user]
        )
        scores = [score for _, _, score in recommendations[user]]
        assert scores == sorted(scores, reverse=True) and all(
            0 < score <= 1 for score in scores
        )
    if is_learnable:
        current_memberships_sql = """SELECT DISTINCT server_name, database_name, user_name, role_name
                 FROM current_snapshots JOIN snapshot_memberships USING (snapshot_id)"""
        hits = [
            row[3] in {role for _, role, _ in recommendations[row[:3]]}
            for row in run_duckdb_query(
                data, prepend_definitions(current_memberships_sql)
            )[1]
            if row[:3] in roles_by_user
            and row[3] in roles_by_db[row[:2]] - roles_by_user[row[:3]]
        ]
        assert len(hits) >= 100 and sum(hits) >= 0.85 * len(hits)


def test_recommendations_ignore_data_after_training_cutoff(spark, data_root):
    history = History.read(spark, str(data_root / "sf0.001"))
    pre_cutoff_df = recommendation.recommend_roles(
        history_before(history, ROLE_LEARNING_CUTOFF), ROLE_LEARNING_CUTOFF
    )
    assert rows(pre_cutoff_df) == rows(
        recommendation.recommend_roles(history, ROLE_LEARNING_CUTOFF)
    )


def test_held_out_grants_are_scored_and_correctly_labeled(spark, data):
    scored_df = queries.predict_grant_removal(spark, data)
    join_condition = " AND ".join(
        f"n.{column} IS NOT DISTINCT FROM g.{column}" for column in GRANT
    )
    labels_sql = f"""
        SELECT g.*, n.snapshot_id IS NULL AS removed
        FROM usable_snapshots s JOIN distinct_grants g USING (snapshot_id)
        LEFT JOIN distinct_grants n ON n.snapshot_id = next_snapshot_id AND {join_condition}
        WHERE capture_date >= '2024-03-15' AND next_snapshot_id IS NOT NULL"""
    assert_matches_sql(scored_df.drop("score"), data, prepend_definitions(labels_sql))
    assert scored_df.where("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()


@pytest.mark.parametrize(
    ("sample", "lost_per_thousand"), [("sf0.1", 0), ("sf0.01", 0), ("sf0.01", 3)]
)
def test_removed_grants_score_higher_than_retained_grants(
    spark, data_root, tmp_path, sample, lost_per_thousand
):
    source_history = History.read(spark, str(data_root / sample))
    # Simulate a flaky capture by nulling some object names, so that grants disappear and reappear.
    noisy_df = source_history.permissions.selectExpr(
        "* EXCEPT (object_name)",
        f"if(pmod(hash(*), 1000) < {lost_per_thousand}, NULL, object_name) AS object_name",
    )
    history = History(
        lambda table: (
            noisy_df if table == "snapshot_permissions" else source_history.table(table)
        )
    )
    scored_df = removal_risk.predict_grant_removal(
        history, REMOVAL_LEARNING_CUTOFF, str(tmp_path / "model")
    )

    scored_pdf = scored_df.select("removed", "score").toArrow().to_pandas()
    n_removed = scored_pdf.removed.sum()
    mann_whitney_u = (
        scored_pdf.score.rank()[scored_pdf.removed].sum()
        - n_removed * (n_removed + 1) / 2
    )
    assert mann_whitney_u / (n_removed * (len(scored_pdf) - n_removed)) >= 0.75
    assert 1 / 3 < scored_pdf.score.mean() / scored_pdf.removed.mean() < 3


def test_scores_have_no_temporal_leakage_and_saved_model_reproduces_them(
    spark, data_root, tmp_path
):
    history = History.read(spark, str(data_root / "sf0.001"))
    model_dir = str(tmp_path / "model")
    early_scores_df = removal_risk.predict_grant_removal(
        history_before(history, day(100)), REMOVAL_LEARNING_CUTOFF, model_dir
    )
    observations_df = removal_risk.build_grant_observations(history)
    assert not early_scores_df.isEmpty()
    for model in [
        PipelineModel.load(model_dir),
        removal_risk.fit_model(observations_df, REMOVAL_LEARNING_CUTOFF),
    ]:
        assert set(rows(early_scores_df)) < set(
            rows(
                removal_risk.score_grants(model, observations_df),
                *early_scores_df.columns,
            )
        )


def test_user_gaining_more_access_than_peers_ranks_first(spark, fleet):
    for snapshot_id, capture_date in [(1, day(1)), (2, day(60))]:
        fleet.header(snapshot_id, capture_date)
        fleet.user(snapshot_id, "idle")
        for name in [
            "a",
            "b",
            "c",
            "climber",
            *(["joiner"] if snapshot_id == 2 else []),
        ]:
            fleet.user(snapshot_id, name)
            fleet.member(snapshot_id, "clerks", name)
            for table in ["t1", "t2", "t3", "t3"]:
                fleet.grant(snapshot_id, name, "SELECT", "sales", table)
    fleet.member(2, "db_owner", "climber")

    scores_df = queries.unusual_access_scores(spark, fleet.write())
    ranked = rows(
        scores_df,
        "rank",
        "user_name",
        "n_peers",
        "peer_distance",
        "n_gained",
        "history_distance",
        "score",
    )
    assert ranked[0] == pytest.approx((1, "climber", 4, 0.2, 1, 0.2, 0.8 + 0.2 * 0.2))
    assert ranked[1] == pytest.approx(
        (2, "joiner", 4, 1 / 17, None, None, 0.2 * 0.75 / 17)
    )
    assert ranked[2] == pytest.approx((3, "a", 4, 1 / 17, 0, 0, 0.2 * 0.5 / 17))
    assert ranked[5] == (6, "idle", 0, 0, None, None, 0)
    assert rows(scores_df.where("surprise > 0"), "user_name", "oddest_item") == [
        ("climber", "db_owner")
    ]


def test_top_ranks_include_injected_outliers_and_few_users_without_a_team(
    spark, data_root, fleet
):
    data_dir = str(data_root / "sf0.01")
    non_owners_sql = """
        SELECT DISTINCT snapshot_id, server_name, database_name, user_name
        FROM snapshot_users JOIN current_snapshots USING (snapshot_id)
        ANTI JOIN (FROM snapshot_memberships WHERE role_name = 'db_owner') USING (snapshot_id, user_name)"""
    outlier_users = random.Random(1).sample(
        sorted(run_duckdb_query(data_dir, prepend_definitions(non_owners_sql))[1]), 18
    )
    for snapshot_id, *_, name in outlier_users[:6]:
        fleet.member(snapshot_id, "db_owner", name)
    for snapshot_id, *_, name in outlier_users[6:12]:
        fleet.grant(snapshot_id, name, "ALTER ANY USER")
    for snapshot_id, *_, name in outlier_users[12:]:
        for table in ["salaries", "cards", "keys"]:
            fleet.grant(snapshot_id, name, "ALTER", "vault", f"{table} of {name}")
    source_history = History.read(spark, data_dir)
    injected_history = History.read(spark, fleet.write())

    scores_df = score_unusual_access(
        source_history.changed(
            lambda table, df: df.union(injected_history.table(table))
        )
    )
    ranked = rows(
        scores_df,
        "rank",
        "server_name",
        "database_name",
        "user_name",
        "peer_group <> 'team' AND n_gained = 0",
    )
    top_users = ranked[: len(ranked) // 20]
    assert {user[1:] for user in outlier_users} <= {user[1:4] for user in top_users}
    assert sum(bool(user[-1]) for user in top_users) <= len(top_users) // 10


def test_lower_similarity_threshold_finds_all_pairs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    all_pairs_sql = build_definition_query("similar_users").replace(
        "similarity >= 0.8", "similarity >= 0.5"
    )
    assert (
        assert_matches_sql(
            queries.similar_users(spark, data_dir, min_similarity=0.5),
            data_dir,
            all_pairs_sql,
        )
        > 1000
    )


def test_oversized_buckets_are_split_without_losing_pairs(spark, fleet):
    rng = random.Random(6)
    fleet.header(1, day(1))
    for i in range(150):
        base_tables = rng.sample(range(40), rng.randint(5, 16))
        for name, tables in {
            f"u{i}": base_tables,
            f"v{i}": [*base_tables[rng.randint(0, 2) :], 39],
        }.items():
            fleet.user(1, name)
            for table in tables:
                fleet.grant(1, name, "SELECT", "sales", f"t{table}")
    data_dir = fleet.write()
    pairs_df = similarity.similar_users(History.read(spark, data_dir), max_bucket=2)
    assert (
        assert_matches_sql(pairs_df, data_dir, build_definition_query("similar_users"))
        > 50
    )
