"""Command-line interface: ``python -m grantbook COMMAND --data-dir FOLDER ...``.

Each public function in the registered ``queries`` and ``commands`` modules becomes a subcommand,
and its parameters become the options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantbook.jobs import commands as maintenance
from grantbook.jobs import queries as jobs
from grantbook.mining import queries as mining
from grantbook.operators import queries as operators
from grantbook.plans import queries as plans
from grantbook.scratch import scratch_path
from grantbook.session import build_session
from grantbook.sources.schemas import DATABASE, REQUEST_SCHEMA
from grantbook.sources.tables import DataFolders, table_path
from grantbook.streaming import commands as streams

_REQUEST_COLUMNS = dict(field.split() for field in REQUEST_SCHEMA.split(","))
# Maps each request type to its arguments and the commands that handle only that type.
_REQUEST_TYPES = {
    "snapshot": ("database_name", "snapshot_database"),
    "apply": (
        "database_name snapshot_id user_name create_logins copy_sid destination_database mapping_xml",
        "apply_plan apply_script executable_statements pending_changes apply_preflight",
    ),
    "restore": ("database_name snapshot_id", "restore_plan restore_losses"),
    "clone": (
        "user_name new_user login_type create_logins copy_sid",
        "clone_plan clone_targets clone_gaps",
    ),
    "remove_all_users": ("database_name", "remove_all_users_plan"),
    "remove_login": (
        "user_name drop_login",
        "remove_login_plan login_footprint offboarding_gaps",
    ),
}
_REQUEST_TYPE_BY_COMMAND = {
    name: request_type
    for request_type, (_, names) in _REQUEST_TYPES.items()
    for name in names.split()
}
# Displayed results are sorted by the first entry whose columns are all present, then by every column.
_DISPLAY_SORT_KEYS = (
    ("request_id", "seq"),
    (*DATABASE, "seq"),
    ("server_name", "seq"),
    (*DATABASE, "user_name", "perm_type", "perm"),
    ("rank", "peer_distance"),
    (),
)


def get_commands() -> dict[str, Callable[..., DataFrame | None]]:
    """Return all command functions, keyed by name."""
    return {
        name: function
        for module in (jobs, maintenance, plans, operators, mining, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grantbook", description="Snapshots, reports and plans of access."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in get_commands().items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        parameters = dict(inspect.signature(function).parameters)
        del parameters["spark"]
        if parameters.pop("data_dir", None):
            subparser.add_argument(
                "--data-dir", default=".", help="the folder of the input tables"
            )
            for source in DataFolders._fields:
                if f"{source}_dir" not in parameters:
                    subparser.add_argument(
                        f"--{source}-dir", help=f"read the {source} from here instead"
                    )
        for parameter in parameters.values():
            subparser.add_argument(
                _format_flag(parameter.name), **_get_option_kwargs(parameter)
            )
        subparser.add_argument(
            "--save-as",
            help="write the result to this folder instead of showing its first rows",
        )
        subparser.add_argument(
            "--rows", type=int, default=200, help="how many rows to show; default: 200"
        )
        if name in _REQUEST_TYPE_BY_COMMAND:
            _add_request_options(subparser, _REQUEST_TYPE_BY_COMMAND[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = get_commands()[options["command"]]
    request_type = _REQUEST_TYPE_BY_COMMAND.get(options["command"])
    request = {
        name: options[name]
        for name in _REQUEST_COLUMNS
        if request_type and options.get(name) is not None
    }
    if request and ("server_name" not in request or options["requests_dir"]):
        parser.error(
            "a single request needs --server-name, and takes the place of --requests-dir"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("grantbook").setLevel(logging.INFO)
    options["spark"] = build_session()
    if request:
        options["requests_dir"] = _write_request(
            options["spark"], request_id=1, request_type=request_type, **request
        )
    if "data_dir" in options:
        options["data_dir"] = DataFolders(
            *(
                options[f"{source}_dir"] or options["data_dir"]
                for source in DataFolders._fields
            )
        )
    result_df = command(
        **{name: options[name] for name in inspect.signature(command).parameters}
    )
    if result_df is None:
        return
    if options["save_as"]:
        result_df.write.parquet(options["save_as"])
    else:
        sort_keys = next(
            keys for keys in _DISPLAY_SORT_KEYS if set(keys) <= set(result_df.columns)
        )
        result_df.orderBy(*sort_keys, *result_df.columns).show(
            options["rows"], truncate=False
        )


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_option_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if parameter.annotation.startswith("datetime"):
        # Always required: a default timestamp would misdate snapshots or make a new run look already completed.
        return {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "such as 2024-05-01T02:00",
        }
    if default is parameter.empty:
        return {"required": True, "type": int if parameter.annotation == "int" else str}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    if default is None:
        return {}
    return {"type": type(default), "default": default, "help": f"default: {default}"}


def _add_request_options(subparser: argparse.ArgumentParser, request_type: str) -> None:
    kwargs_by_type = {
        "string": {},
        "bigint": {"type": int},
        "boolean": {"action": argparse.BooleanOptionalAction},
    }
    group = subparser.add_argument_group(
        "a single request, in place of the table of requests"
    )
    for name in ["server_name", *_REQUEST_TYPES[request_type][0].split()]:
        group.add_argument(_format_flag(name), **kwargs_by_type[_REQUEST_COLUMNS[name]])


def _write_request(spark: SparkSession, **fields: object) -> str:
    """Write a single-row requests table to a scratch directory and return that directory."""
    requests_dir = scratch_path(spark)
    columns = (
        F.lit(fields.get(name)).cast(dtype).alias(name)
        for name, dtype in _REQUEST_COLUMNS.items()
    )
    spark.range(1, numPartitions=1).select(*columns).write.parquet(
        table_path(requests_dir, "access_requests")
    )
    return requests_dir
