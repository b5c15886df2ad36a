"""Tests for plan generation against hand-written expectations for a small shop database."""

import pytest

from grantbook.plans import queries
from grantbook.plans.scripts import read_script, build_script_parts, assemble_scripts
from tests.checks import rows
from tests.fleets import Fleet, day, build_rename_xml

IF_NO_PRINCIPAL = "IF NOT EXISTS (SELECT * FROM sys.database_principals WHERE name = "
IF_NO_LOGIN = "IF NOT EXISTS (SELECT * FROM sys.server_principals WHERE name = "
IF_NO_GRANT = (
    "IF NOT EXISTS (SELECT * FROM sys.database_permissions WHERE class_desc = "
)
EXPECTED_SHOP_SCRIPT = [
    "-- Database: shop",
    "-- Snapshot ID: 5000000000",
    "",
    "USE [shop];",
    "",
    "-- ### LOGINS ###",
    IF_NO_LOGIN + "N'CORP\\bo') BEGIN CREATE LOGIN [CORP\\bo] FROM WINDOWS  END",
    IF_NO_LOGIN
    + "N'neil_login') BEGIN CREATE LOGIN [neil_login] WITH PASSWORD = 0x0AFF HASHED, SID=0x01 END",
    "ALTER LOGIN [CORP\\bo] DISABLE",
    "",
    "-- ### REPAIR USERS ###",
    "IF EXISTS (SELECT * FROM sys.database_principals dp LEFT JOIN sys.server_principals sp ON dp.sid = sp.sid "
    "WHERE dp.type = 'S' AND sp.sid IS NULL AND dp.name = N'o''neil') "
    "EXEC sp_change_users_login 'Auto_Fix', 'o''neil';",
    "",
    "-- ### USERS ###",
    IF_NO_PRINCIPAL + "N'bo') CREATE USER [bo] FOR LOGIN [CORP\\bo];",
    IF_NO_PRINCIPAL
    + "N'o''neil') CREATE USER [o'neil] FOR LOGIN [neil_login] WITH DEFAULT_SCHEMA=[sales];",
    "",
    "-- ### ROLES ###",
    IF_NO_PRINCIPAL + "N'a]b' AND type = 'R') CREATE ROLE [a]]b] AUTHORIZATION [dbo]",
    IF_NO_PRINCIPAL + "N'till' AND type = 'A') CREATE APPLICATION ROLE [till] "
    "WITH PASSWORD = $(APP_ROLE_PASSWORD) , DEFAULT_SCHEMA=[sales]",
    "",
    "-- ### ROLE ASSIGNMENTS ###",
    "IF IS_ROLEMEMBER('a]b','o''neil') = 0 EXEC sp_addrolemember @RoleName = 'a]b', @membername = 'o''neil'",
    "",
    "-- ### OBJECT PERMISSIONS ###",
    IF_NO_GRANT
    + "'OBJECT_OR_COLUMN' AND grantee_principal_id = DATABASE_PRINCIPAL_ID('a]b') "
    "AND Permission_Name = 'SELECT' AND State_Desc = 'GRANT' AND major_id = OBJECT_ID(N'[sales].[it''s]]]') "
    "AND minor_id = 0 ) GRANT SELECT ON [sales].[it's]]] TO [a]]b]",
    IF_NO_GRANT
    + "'OBJECT_OR_COLUMN' AND grantee_principal_id = DATABASE_PRINCIPAL_ID('bo') "
    "AND Permission_Name = 'UPDATE' AND State_Desc = 'DENY' AND major_id = OBJECT_ID(N'[sales].[t]') "
    "AND minor_id = columnproperty(object_id(N'[sales].[t]'),N'pay', 'columnid') ) "
    "DENY UPDATE ON [sales].[t] ([pay])TO [bo]",
    "",
    "-- ### SCHEMA PERMISSIONS ###",
    IF_NO_GRANT
    + "'SCHEMA' AND grantee_principal_id = DATABASE_PRINCIPAL_ID('bo') AND Permission_Name = 'EXECUTE' "
    "AND State_Desc = 'GRANT_WITH_GRANT_OPTION' AND major_id = SCHEMA_ID(N'sales')) "
    "GRANT EXECUTE ON SCHEMA :: [sales] TO [bo] WITH GRANT OPTION;",
    "",
    "-- ### DATABASE PERMISSIONS ###",
    IF_NO_GRANT
    + "'DATABASE' AND grantee_principal_id = DATABASE_PRINCIPAL_ID('o''neil') "
    "AND Permission_Name = 'CONNECT' AND State_Desc = 'GRANT' AND major_id = 0) GRANT CONNECT TO [o'neil];",
]


def fill_shop(fleet):
    """Populate the shop database with dummy hashes and SIDs. The highest snapshot ID is the oldest and is empty."""
    latest_snapshot_id = 5_000_000_000
    fleet.database()
    fleet.header(latest_snapshot_id, day(10))
    fleet.header(latest_snapshot_id + 1, day(1))
    fleet.header(7, day(10), db="other")
    fleet.user(
        latest_snapshot_id,
        "o'neil",
        "neil_login",
        "S",
        "sales",
        sid=b"\x01",
        secret=b"\x0a\xff",
    )
    fleet.user(latest_snapshot_id, "bo", "CORP\\bo", disabled=True)
    fleet.role(latest_snapshot_id, "a]b")
    fleet.role(latest_snapshot_id, "till", "A", "sales")
    fleet.member(latest_snapshot_id, "a]b", "o'neil")
    fleet.member(latest_snapshot_id, "db_owner", "dbo")
    fleet.grant(latest_snapshot_id, "a]b", "SELECT", "sales", "it's]")
    fleet.grant(latest_snapshot_id, "bo", "UPDATE", "sales", "t", "pay", state="D")
    fleet.grant(latest_snapshot_id, "bo", "EXECUTE", "sales", state="W")
    fleet.grant(latest_snapshot_id, "o'neil", "CONNECT")
    fleet.grant(latest_snapshot_id, "public", "SHOWPLAN")
    return fleet


def statements_by_request(plan):
    """Return each request's statements in order, falling back to the status when a statement is null."""
    plans = {}
    for request_id, seq, text in rows(
        plan, "request_id", "seq", "coalesce(statement, status)"
    ):
        plans.setdefault(request_id, []).append(text)
        assert seq == len(plans[request_id])
    return plans


def extract_from_keyword(keyword, statements):
    return [
        statement[statement.index(keyword) :]
        for statement in statements
        if keyword in statement
    ]


@pytest.fixture(scope="module")
def applied(spark, tmp_path_factory):
    shop = fill_shop(Fleet(tmp_path_factory.mktemp("shop")))
    rename_xml = build_rename_xml(
        {"original": "BO", "new": "one"},
        {"original": "bo", "new": "two", "LoginType": "s"},
    )
    requests = {
        "plain": shop.request("apply", "SHOP "),
        "older": shop.request(
            "apply", "shop", snapshot=5_000_000_001, destination="co]py"
        ),
        "foreign": shop.request("apply", "shop", snapshot=7),
        "broken": shop.request("apply", "shop", xml=rename_xml[:-1]),
        "one user": shop.request("apply", "shop", user="O'NEIL", copy_sid=False),
        "no logins": shop.request("apply", "shop", create_logins=False),
        "twins": shop.request("apply", "shop", xml=rename_xml),
    }
    plan = queries.apply_plan(spark, shop.write())
    plans = statements_by_request(plan)
    return {
        "table": plan,
        **{name: plans[request_id] for name, request_id in requests.items()},
    }


def test_default_request_scripts_latest_snapshot(applied):
    assert applied["plain"] == EXPECTED_SHOP_SCRIPT


def test_empty_snapshot_produces_only_template_lines(applied):
    assert len(applied["older"]) == 20
    assert applied["older"][:4] == [
        "-- Database: shop",
        "-- Snapshot ID: 5000000001",
        "",
        "USE [co]]py];",
    ]


def test_invalid_requests_return_single_status_line(applied):
    assert applied["foreign"] == ["no_snapshot"]
    assert applied["broken"] == ["invalid_mapping"]


def test_single_user_request_creates_no_other_users_or_roles(applied):
    assert extract_from_keyword("CREATE", applied["one user"]) == [
        "CREATE LOGIN [neil_login] WITH PASSWORD = 0x0AFF HASHED END",
        "CREATE USER [o'neil] FOR LOGIN [neil_login] WITH DEFAULT_SCHEMA=[sales];",
    ]


def test_login_creation_can_be_skipped(applied):
    assert applied["no logins"] == EXPECTED_SHOP_SCRIPT[:6] + EXPECTED_SHOP_SCRIPT[9:]


def test_user_with_two_mappings_is_scripted_under_new_names_only(applied):
    assert extract_from_keyword("DENY UPDATE", applied["twins"]) == [
        "DENY UPDATE ON [sales].[t] ([pay])TO [one]",
        "DENY UPDATE ON [sales].[t] ([pay])TO [two]",
    ]


def test_mapping_windows_user_to_sql_login_reports_missing_credential(applied):
    assert applied["twins"][8:10] == [
        "missing_credential",
        "ALTER LOGIN [CORP\\bo] DISABLE",
    ]


def test_script_round_trips_when_split_into_parts(spark, applied, tmp_path):
    parts = build_script_parts(applied["table"], lines_per_part=1)
    parts.write.parquet(str(tmp_path / "scripts"))
    assert "".join(read_script(spark, str(tmp_path / "scripts"), 1)) == "\r\n".join(
        EXPECTED_SHOP_SCRIPT
    )
    scripts = rows(assemble_scripts(parts), "request_id", "script", "n_problems")
    assert scripts[0] == (1, "\r\n".join(EXPECTED_SHOP_SCRIPT), 0) and scripts[2] == (
        3,
        None,
        1,
    )


def test_clone_targets_only_online_databases_where_user_has_role(spark, fleet):
    fill_shop(fleet)
    for snapshot_id, name, state in [
        (11, "archive", 0),
        (12, "closed", 6),
        (13, "direct", 0),
    ]:
        fleet.database(name, snapshot_id, state)
        fleet.header(snapshot_id, day(10), name)
        fleet.grant(snapshot_id, "o'neil", "CONNECT")
    fleet.member(11, "db_datareader", "O'Neil")
    fleet.member(12, "db_datareader", "o'neil")
    clone_request = fleet.request("clone", user="o'neil", new_user="<r&d>")
    blank_name_request = fleet.request("clone", user="o'neil", new_user=" ")
    data_dir = fleet.write()

    plans = statements_by_request(queries.clone_plan(spark, data_dir))
    assert extract_from_keyword("USE [", plans[clone_request]) == [
        "USE [archive];",
        "USE [shop];",
    ]
    assert extract_from_keyword("CREATE", plans[clone_request]) == [
        "CREATE USER [<r&d>] FOR LOGIN [<r&d>];",
        "CREATE LOGIN [<r&d>] FROM WINDOWS  END",
        "CREATE USER [<r&d>] FOR LOGIN [<r&d>] WITH DEFAULT_SCHEMA=[sales];",
    ]
    assert plans[blank_name_request] == ["invalid_request"]
    gaps = queries.clone_gaps(spark, data_dir).where(f"request_id = {clone_request}")
    assert rows(gaps, "database_name", "reason") == [
        ("closed", "not_online"),
        ("direct", "no_role"),
    ]


def test_restore_removes_users_first_and_requires_snapshot(spark, fleet):
    fill_shop(fleet)
    for principal_id, name, principal_type in [
        (1, "dbo", "S"),
        (5, "bo", "U"),
        (6, "it's", "A"),
        (7, "signer", "C"),
    ]:
        fleet.principal(principal_id, name, principal_type)
    fleet.securable("CERTIFICATE", 1, "seal", owner=7)
    for schema_id in [4, 5, 1000, 1001]:
        fleet.securable("SCHEMA", schema_id, f"s{schema_id}", owner=5)
    valid_request = fleet.request("restore", "Shop")
    no_snapshot_request = fleet.request("restore", "shop", snapshot=99)
    data_dir = fleet.write()

    plans = statements_by_request(queries.restore_plan(spark, data_dir))
    assert plans[valid_request] == [
        "ALTER AUTHORIZATION ON SCHEMA:: [s1000] TO dbo;",
        "ALTER AUTHORIZATION ON SCHEMA:: [s5] TO dbo;",
        "exec sp_revokedbaccess 'bo'",
        "exec sp_revokedbaccess 'it''s'",
        *(
            f"USE [shop]; {line}"
            for line in EXPECTED_SHOP_SCRIPT[5:]
            if line and not line.startswith("--")
        ),
    ]
    assert plans[no_snapshot_request] == ["no_snapshot"]
    losses = rows(queries.restore_losses(spark, data_dir), "kind", "name")
    assert losses == [
        ("schema_owner", "s1000"),
        ("schema_owner", "s5"),
        ("user", "it's"),
    ]


def test_login_removal_is_rejected_if_user_is_protected_in_any_database(spark, fleet):
    for db in ["a", "b]"]:
        for principal_id, name in [(1, "dbo"), (5, "Ann"), (6, "signer")]:
            fleet.principal(principal_id, name, db=db)
    fleet.securable("CERTIFICATE", 1, "seal", owner=6, db="b]")
    fleet.login(300, "ANN")
    for name in ["ann ", "Signer", "dbo", "nobody", ""]:
        fleet.request("remove_login", user=name)
    fleet.request("remove_login", user="ann", drop_login=False)

    drop_statements = ["USE [a]; DROP USER [Ann];", "USE [b]]]; DROP USER [Ann];"]
    assert list(
        statements_by_request(queries.remove_login_plan(spark, fleet.write())).values()
    ) == [
        [*drop_statements, "DROP LOGIN [ANN]"],
        ["certificate_owner"],
        ["system_user"],
        ["no_databases", "no_login"],
        ["invalid_request"],
        drop_statements,
    ]


def test_user_mapping_xml_is_parsed_strictly(spark, fleet):
    def build_xml(body, user_tag="<user>"):
        return f"<altusers>{user_tag}<original>a</original>{body}</user></altusers>"

    # The invalid XML documents are synthetic test inputs.
    invalid_rows = [(0, None, None, "invalid_mapping")]
    cases = [
        (
            build_xml("<new> b&amp;&#233; </new><new>c</new>"),
            [(1, " b&é ", None, "ok")],
        ),
        (
            build_xml(
                "<new><![CDATA[<b>]]></new><logintype/><LoginType>sql</LoginType>"
            ),
            [(1, "<b>", "S", "ok")],
        ),
        (
            build_xml(
                "<!-- why --><new x='1'> </new><ticket>1</ticket>", "<user id='1'>"
            ),
            [(1, " ", None, "ok")],
        ),
        (
            '<?xml version="1.0" encoding="utf-16"?>\n' + build_xml("<new>é</new>"),
            [(1, "é", None, "ok")],
        ),
        ("<altusers><group><user/></group></altusers>", []),
        ("", []),
        (" ", invalid_rows),
        (build_xml("<New>b</New>"), invalid_rows),
        (build_xml("<new></new>"), invalid_rows),
        (build_xml("<new>r&d</new>"), invalid_rows),
        (build_xml("<new>b\0</new>"), invalid_rows),
        (build_xml("<new>b</new>") + "<altusers/>", invalid_rows),
        (build_xml("<new>b</new>").replace("altusers", "users"), invalid_rows),
    ]
    expected = [
        (fleet.request("apply", "shop", xml=xml), entries) for xml, entries in cases
    ]
    parsed = queries.parse_user_mappings(spark, fleet.write())
    assert rows(
        parsed, "request_id", "position", "new_user", "login_type", "status"
    ) == [(request_id, *entry) for request_id, entries in expected for entry in entries]
