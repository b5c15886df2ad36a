"""Tests for the command-line interface."""

import pytest

from grantbook.cli import build_parser, get_commands, main
from tests.checks import rows
from tests.fleets import day


def test_help_lists_all_commands():
    help_text = " ".join(build_parser().format_help().split())
    assert all(name in help_text for name in get_commands())


def test_job_requires_run_time(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["nightly_run", "--history-dir", "anywhere"])
    assert "--run-time" in capsys.readouterr().err


def test_reports_read_history_written_by_jobs(spark, fleet, tmp_path, capsys):
    fleet.database()
    fleet.header(7, day(1), "old")
    data_dir = fleet.write()
    history_dir = str(tmp_path / "history")
    report_dir = str(tmp_path / "report")

    main(["import_history", "--seed-dir", data_dir, "--history-dir", history_dir])
    assert "old" in capsys.readouterr().out
    main(
        [
            "snapshot_all_databases",
            "--catalog-dir",
            data_dir,
            "--history-dir",
            history_dir,
            "--run-time",
            "2024-01-03",
        ]
    )
    main(["current_snapshots", "--history-dir", history_dir, "--save-as", report_dir])
    assert rows(spark.read.parquet(report_dir)) == [
        (7, "srv", "old", day(1)),
        (8, "srv", "shop", day(2)),
    ]


def test_print_script_outputs_stored_script(spark, fleet, tmp_path, capsys):
    fleet.header(7, day(1))
    request_id = fleet.request("apply", "shop")
    scripts_dir = str(tmp_path / "scripts")
    main(["apply_script", "--data-dir", fleet.write(), "--output-dir", scripts_dir])
    capsys.readouterr()

    main(
        ["print_script", "--scripts-dir", scripts_dir, "--request-id", str(request_id)]
    )
    lines = capsys.readouterr().out.split("\r\n")
    assert lines[:2] == ["-- Database: shop", "-- Snapshot ID: 7"] and len(lines) == 20


def test_single_request_from_arguments_prints_ordered_plan(spark, fleet, capsys):
    fleet.database()
    fleet.header(7, day(1))
    fleet.user(7, "ann")
    fleet.member(7, "clerks", "ann")
    fleet.request("clone", user="ann", new_user="somebody else")
    request_args = [
        "--server-name",
        "srv",
        "--user-name",
        "Ann",
        "--new-user",
        "bob",
        "--no-create-logins",
    ]
    main(["clone_plan", "--data-dir", fleet.write(), *request_args])

    output = capsys.readouterr().out
    assert [
        int(line.split("|")[4])
        for line in output.splitlines()
        if line.startswith("|1 ")
    ] == list(range(1, 23))
    assert (
        "CREATE USER [bob]" in output
        and "CREATE LOGIN" not in output
        and "somebody else" not in output
    )


def test_single_request_requires_server_name(capsys):
    with pytest.raises(SystemExit):
        main(["remove_login_plan", "--user-name", "ann"])
    assert "needs --server-name" in capsys.readouterr().err


def test_report_is_sorted_by_database_and_user(spark, fleet, capsys):
    for snapshot_id, db in [(1, "b"), (2, "a")]:
        fleet.header(snapshot_id, day(1), db)
        for name in "yx":
            fleet.user(snapshot_id, name)
    main(["current_permissions", "--data-dir", fleet.write(), "--rows", "3"])
    output_rows = [
        line.replace(" ", "").split("|")[4:6]
        for line in capsys.readouterr().out.splitlines()
        if "srv" in line
    ]
    assert output_rows == [["a", "x"], ["a", "y"], ["b", "x"]]
