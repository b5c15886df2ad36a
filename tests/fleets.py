"""Row-by-row builders for small test fleets. All names, SIDs and password hashes in the tests are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import count, product
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from grantbook.sources.schemas import INPUT_TABLES, SERVER_SNAPSHOT

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
STATES = {
    "G": "GRANT",
    "W": "GRANT_WITH_GRANT_OPTION",
    "D": "DENY",
    "R": "REVOKE",
    "X": "UNHEARD_OF",
}
TYPES = {
    "S": "SQL_USER",
    "U": "WINDOWS_USER",
    "G": "WINDOWS_GROUP",
    "C": "CERTIFICATE_MAPPED_USER",
    "R": "DATABASE_ROLE",
    "A": "APPLICATION_ROLE",
}


def day(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset_days)


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    write_rows(path, INPUT_TABLES[table], rows)


def write_rows(path: Path, schema_ddl: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in schema_ddl.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


class Fleet:
    """Builder for the input tables. Rows default to database ``shop`` on server ``srv``."""

    def __init__(self, folder: Path):
        self.rows = {table: [] for table in INPUT_TABLES}
        self._folder = folder
        self._versions = 0
        self._request_ids = count(1)

    def write(self) -> str:
        """Write the current rows of every table to a new data folder and return its path."""
        self._versions += 1
        folder = self._folder / str(self._versions)
        for table, rows in self.rows.items():
            write_table(folder / f"{table}.parquet", table, rows)
        return str(folder)

    def database(self, name="shop", database_id=5, state=0, source=None, server="srv"):
        self.rows["sys_databases"].append(
            (server, name, database_id, state, "OFFLINE" if state else "ONLINE", source)
        )

    def principal(
        self,
        principal_id,
        name,
        kind="S",
        sid=None,
        schema=None,
        fixed=False,
        db="shop",
        server="srv",
    ):
        type_desc = "SERVER_ROLE" if db is None and kind == "R" else TYPES[kind]
        row = (
            server,
            db,
            principal_id,
            name,
            kind,
            type_desc,
            schema,
            sid,
            fixed,
            None,
            None,
        )
        self.rows["sys_principals"].append(row)

    def login(
        self,
        principal_id,
        name,
        kind="S",
        sid=None,
        secret=None,
        disabled=False,
        server="srv",
    ):
        row = (
            server,
            None,
            principal_id,
            name,
            kind,
            "LOGIN",
            None,
            sid,
            False,
            disabled,
            secret,
        )
        self.rows["sys_principals"].append(row)

    def live_member(self, role_id, member_id, db="shop", server="srv"):
        self.rows["sys_role_members"].append((server, db, role_id, member_id))

    def live_grant(
        self,
        grantee,
        permission,
        on="DATABASE",
        major=0,
        minor=0,
        state="G",
        db="shop",
        server="srv",
    ):
        self.rows["sys_permissions"].append(
            (server, db, on, major, minor, grantee, permission, state, STATES[state])
        )

    def securable(
        self,
        kind,
        major,
        name,
        schema_id=None,
        owner=None,
        minor=0,
        db="shop",
        server="srv",
    ):
        self.rows["sys_securables"].append(
            (server, db, kind, major, minor, name, schema_id, owner)
        )

    def header(self, snapshot_id, at, db="shop", server="srv"):
        self.rows["snapshot_headers"].append((snapshot_id, server, db, at))

    def user(
        self,
        snapshot_id,
        name,
        login=None,
        kind="U",
        schema=None,
        disabled=False,
        sid=None,
        secret=None,
    ):
        row = (
            snapshot_id,
            name,
            kind,
            TYPES[kind],
            schema,
            login or name,
            kind,
            disabled,
            sid,
            secret,
        )
        self.rows["snapshot_users"].append(row)

    def role(self, snapshot_id, name, kind="R", schema=None):
        self.rows["snapshot_roles"].append(
            (snapshot_id, name, kind, TYPES[kind], schema)
        )

    def member(self, snapshot_id, role, name):
        self.rows["snapshot_memberships"].append((snapshot_id, role, name))

    def grant(
        self,
        snapshot_id,
        name,
        permission,
        schema=None,
        obj=None,
        column=None,
        state="G",
        on=None,
    ):
        on = on or ("OBJECT_OR_COLUMN" if obj else "SCHEMA" if schema else "DATABASE")
        row = (
            snapshot_id,
            on,
            state,
            STATES[state],
            permission,
            schema,
            obj,
            column,
            name,
        )
        self.rows["snapshot_permissions"].append(row)

    def server_fact(self, snapshot_id, login, permission, kind="SERVER_PERMISSION"):
        self.rows["snapshot_server_permissions"].append(
            (snapshot_id, permission, kind, login)
        )

    def request(self, kind, db=None, *, at=day(100), server="srv", **arguments) -> int:
        request_id = next(self._request_ids)
        arg_names = "snapshot user new_user login_type create_logins copy_sid drop_login destination xml".split()
        assert set(arguments) <= set(arg_names)
        self.rows["access_requests"].append(
            (request_id, at, kind, server, db, *map(arguments.get, arg_names))
        )
        return request_id


def build_rename_xml(*entries: dict[str, str]) -> str:
    users = (
        "".join(f"<{tag}>{escape(text)}</{tag}>" for tag, text in entry.items())
        for entry in entries
    )
    return (
        "<altusers>" + "".join(f"<user>{user}</user>" for user in users) + "</altusers>"
    )


SERVERS = ["srv", "SRV", "other"]
DATABASES = ["shop", "Shop ", "o'dd]db", "master", " "]
USER_NAMES = [
    "ann",
    "Ann",
    "ann ",
    "ann b",
    " ann",
    "b]ob",
    "o'neil",
    "Élan",
    "élan",
    "r&d",
    "dom\\joe",
    "dbo",
    "sa",
]
USER_NAMES += ["##a##", "###", "nt service\\x", "\U0001d4b3", "ｘ"]
ROLES = [
    "readers",
    "Readers",
    "wri]ters",
    "db_owner",
    "db_datareader",
    "db_denydatareader",
    "public",
    "ann",
]
OBJECTS = ["t", "T", "o'b]j", ""]
BYTES = [
    None,
    b"",
    b"\x01",
    b"\x7f",
    b"\x80",
    b"\xff\x00",
    b"\x02",
    b"\x03",
    b"\x04",
    b"\x05",
]
PERMISSIONS = ["SELECT", "SELECT", "CONTROL", "UPDATE"]


def fill_with_edge_cases(fleet: Fleet, seed: int) -> Fleet:
    """Add random rows from small value pools, so near-duplicate names, ties, cycles, nulls and orphan IDs are common."""
    rng = random.Random(seed)
    for server in SERVERS:
        _add_random_server_access(fleet, rng, server)
        for index, db in enumerate(DATABASES):
            _add_random_database(fleet, rng, server, db, index + 3)
    _add_random_history(fleet, rng)
    _add_random_requests(fleet, rng)
    for table, rows in fleet.rows.items():
        if table not in ("snapshot_headers", "access_requests"):
            rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    _add_random_rules_and_owners(fleet, rng)
    return fleet


def _add_random_rules_and_owners(fleet, rng):
    """Add object owners and permission rules with gaps, chains and cycles. The last server exports no rules."""
    pick = rng.choice
    permissions = ["SELECT", "UPDATE", "CONTROL", "ALTER"]
    for server in SERVERS[:-1]:
        for kind in [
            "DATABASE",
            "SCHEMA",
            "CERTIFICATE",
            "OBJECT",
            "TABLE",
            "PROCEDURE",
            "COLUMN",
        ]:
            for name in rng.sample(permissions, pick([3, 4, 4])):
                covering = pick([None, "CONTROL", *permissions])
                parent = pick([None, *[name] * 6, *permissions])
                fleet.rows["sys_permission_rules"] += [
                    (server, kind, name, covering, parent)
                ] * pick([1, 2])
        for role in ROLES[:6]:
            fleet.rows["sys_fixed_role_permissions"].append(
                (server, role, pick(permissions), pick("GGD"))
            )
    for server, db, object_id in product(SERVERS, DATABASES, [4, 5, 6, 1000]):
        details = (
            server,
            db,
            object_id,
            pick(["TABLE", "TABLE", "PROCEDURE"]),
            pick([None, 1, 6, 7, 8, 10, 99]),
        )
        fleet.rows["sys_object_details"] += [details] * pick([0, 1, 1, 2])


def _add_random_server_access(fleet, rng, server):
    pick = rng.choice
    for role_id, name in [(3, "sysadmin"), (4, "securityadmin"), (5, "operators")]:
        fleet.principal(role_id, name, "R", pick(BYTES), db=None, server=server)
    for login_id in [1, *range(6, 13)]:
        disabled = pick([True, False, None])
        fleet.login(
            login_id,
            pick(USER_NAMES),
            pick("SSSUGC"),
            pick(BYTES),
            pick(BYTES),
            disabled,
            server,
        )
    for _ in range(9):
        fleet.live_member(rng.randint(3, 6), rng.randint(1, 13), None, server)
        permission = pick(["CONTROL SERVER", "CONNECT SQL"])
        on = pick(["SERVER", "ENDPOINT"])
        fleet.live_grant(
            rng.randint(1, 13),
            permission,
            on,
            state=pick("GWD"),
            db=None,
            server=server,
        )


def _add_random_database(fleet, rng, server, db, database_id):
    pick = rng.choice
    scope = {"db": db, "server": server}
    if rng.random() < 0.9:
        fleet.database(
            db, database_id, pick([0, 0, 0, 0, 6]), pick([None] * 7 + [5]), server
        )
    fleet.principal(0, "public", "R", **scope)
    for user_id in [1, 4, 5, 6, 7, 8, 9]:
        fleet.principal(
            user_id,
            pick(USER_NAMES),
            pick("SSSUGCA"),
            pick(BYTES),
            pick([None, *OBJECTS]),
            **scope,
        )
    for role_id in range(10, 15):
        fleet.principal(role_id, pick(ROLES), "R", fixed=rng.random() < 0.3, **scope)
    for schema_id in [4, 5, 1000, 1001]:
        fleet.securable(
            "SCHEMA",
            schema_id,
            pick(OBJECTS),
            owner=pick([None, 1, 5, 10, 99]),
            **scope,
        )
    for object_id in [4, 5, 6, 7]:
        fleet.securable(
            "OBJECT", object_id, pick(OBJECTS), pick([None, 4, 5, 5, 1000, 77]), **scope
        )
        fleet.securable("COLUMN", object_id, pick(OBJECTS), minor=1, **scope)
    fleet.securable("CERTIFICATE", 5, "seal", owner=pick([None, 1, 5, 10]), **scope)
    for _ in range(14):
        fleet.live_member(rng.randint(10, 15), rng.randint(0, 15), **scope)
    for _ in range(40):
        on = pick(["OBJECT_OR_COLUMN"] * 5 + ["SCHEMA", "SCHEMA", "DATABASE", "TYPE"])
        major = pick([-3, 0, 4, 5, 6, 7, 1000])
        minor = pick([0, 0, 0, 1, 2])
        fleet.live_grant(
            rng.randint(0, 15),
            pick(PERMISSIONS),
            on,
            major,
            minor,
            pick("GGGWDR"),
            **scope,
        )


def _add_random_history(fleet, rng):
    pick = rng.choice
    snapshot_ids = iter(rng.sample(range(2**33, 2**33 + 200), 200))

    def random_fact():
        names = [pick([None, *OBJECTS[:3], "t", "t"]) for _ in range(2)] + [
            pick([None, None, *OBJECTS])
        ]
        on = pick([None] * 6 + ["OBJECT_OR_COLUMN", "SCHEMA", "DATABASE", "TYPE"])
        account = (
            pick(USER_NAMES),
            pick("SSUG"),
            pick([None, *OBJECTS]),
            rng.random() < 0.3,
            pick(BYTES),
            pick(BYTES),
        )
        return pick(
            [
                (fleet.user, pick(USER_NAMES[:9]), *account),
                (fleet.user, pick(USER_NAMES), *account),
                (fleet.role, pick(ROLES), pick("RRRAC"), pick([None, *OBJECTS])),
                (fleet.member, pick(ROLES), pick(USER_NAMES + ROLES)),
                (fleet.member, pick(ROLES), pick(USER_NAMES[:9])),
                (
                    fleet.grant,
                    pick(USER_NAMES[:9] + ROLES),
                    pick(PERMISSIONS),
                    *names,
                    pick("GGGGWDRX"),
                    on,
                ),
                (
                    fleet.grant,
                    pick(USER_NAMES[:9] + ROLES),
                    "SELECT",
                    None,
                    None,
                    None,
                    pick("GGGWD"),
                ),
                (
                    fleet.server_fact,
                    pick(USER_NAMES[:3]),
                    pick(["sysadmin", "GRANT CONNECT SQL"]),
                ),
            ]
        )

    for server in [*SERVERS, "retired"]:
        for db in [*rng.sample(DATABASES, 4), SERVER_SNAPSHOT]:
            facts = [random_fact() for _ in range(70)]
            for user_name in rng.sample(USER_NAMES, 3):
                facts += [
                    (fleet.user, user_name),
                    *((fleet.grant, user_name, "INSERT", f"s{n}") for n in range(8)),
                ]
            for offset_days in sorted(
                rng.choices(
                    [3, 31, 31 + 2 / 24, 50, 69 + 2.5 / 24, 80, 80, 100, 120.5], k=5
                )
            ):
                snapshot_id = next(snapshot_ids)
                if rng.random() < 0.9:
                    fleet.header(snapshot_id, day(offset_days), db, server)
                if rng.random() < 0.6:
                    facts = [
                        random_fact() if rng.random() < 0.1 else fact for fact in facts
                    ]
                for add_row, *values in facts if rng.random() < 0.85 else []:
                    add_row(snapshot_id, *values)


def _add_random_requests(fleet, rng):
    pick = rng.choice
    kinds = (
        ["apply"] * 5
        + ["clone"] * 3
        + ["remove_login"] * 2
        + ["restore", "remove_all_users", "snapshot", "Apply"]
    )

    def random_name_input(names):
        return pick([pick(names)] * 4 + [pick(names).upper() + " ", "nobody", "", None])

    def random_rename_entry():
        extras = {
            "DefaultSchema": pick(OBJECTS),
            "LoginName": pick(USER_NAMES),
            "logintype": pick(["", "sql", "g"]),
        }
        sampled_extras = dict(
            rng.sample([*extras.items(), ("LoginType", "S")], rng.randint(0, 3))
        )
        return {
            "original": pick(USER_NAMES[:9]),
            "new": pick([*USER_NAMES, ""]),
            **sampled_extras,
        }

    for _ in range(260):
        snapshot_id, server, db, captured_at = pick(fleet.rows["snapshot_headers"])
        rename_xml = build_rename_xml(
            *(random_rename_entry() for _ in range(rng.randint(0, 3)))
        )
        fleet.request(
            pick(kinds),
            pick([db, random_name_input(DATABASES)]),
            at=captured_at
            + timedelta(
                minutes=pick([0, 0, 30, 60, 61, -1, -1440, -7 * 1440, -7 * 1440 - 1])
            ),
            server=server,
            snapshot=pick([None, None, snapshot_id]),
            user=pick(
                [
                    None,
                    random_name_input(USER_NAMES),
                    random_name_input(USER_NAMES[:9] + ROLES),
                ]
            ),
            new_user=random_name_input(USER_NAMES),
            login_type=pick([None, "", "s", "SQL", "G", "x"]),
            create_logins=pick([None, True, False]),
            copy_sid=pick([None, True, False]),
            drop_login=pick([None, True, False]),
            destination=pick([None, None, random_name_input(DATABASES)]),
            xml=pick(
                [
                    None,
                    None,
                    None,
                    "",
                    rename_xml,
                    rename_xml,
                    rename_xml,
                    rename_xml[:-3],
                ]
            ),
        )
