"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from parcelpace import cli
from parcelpace.catalog import QUERIES
from parcelpace.cli import main
from parcelpace.sources.schemas import TIMETABLE
from parcelpace.storage.table import VersionedTable
from tests.depot import write_rows

RUN_TIME_ARGS = ["--run-time", "2024-06-14T12:10+09:00"]


@pytest.fixture
def source(spark, depot) -> list[str]:
    depot.round(parcels=20, seconds=6000)
    depot.open_parcels("A1", 5)
    return ["--source", depot.write(), *RUN_TIME_ARGS]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_daily_applies_rules_file_and_prints_json_response(source, tmp_path, capsys):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(
        "volume_threshold = 10\nhouse_drivers = []\n[model]\nseed = 1\n"
    )
    path_args = [
        "--target",
        f"{tmp_path}/reports",
        "--snapshots",
        f"{tmp_path}/snapshots",
    ]
    options = ["--rules", str(rules_path), "--estimator", "observed", "--env", "prod"]
    assert main(["daily", *source, *path_args, *options, "--sample-size", "2"]) == 0
    response = json.loads(capsys.readouterr().out)
    (report_path,) = Path(response["report"]).glob("*.csv")
    assert report_path.read_text().splitlines()[1] == "A,friday,5,300.0,21300.0,71"
    assert (response["shipping"]["count"], response["shipping"]["sample_n"]) == (5, 2)


def test_daily_reports_unreachable_database(spark, tmp_path, capsys):
    path_args = [
        "--target",
        f"{tmp_path}/reports",
        "--snapshots",
        f"{tmp_path}/snapshots",
    ]
    assert main(["daily", "--source", "jdbc:nowhere:depot", *path_args]) == 1
    response = json.loads(capsys.readouterr().out)
    assert response["status"] == 500
    assert "can't be read" in response["error"]


def test_query_writes_result_to_parquet(spark, source, tmp_path):
    assert main(["query", "open_volume", *source, "--output", f"{tmp_path}/open"]) == 0
    assert spark.read.parquet(f"{tmp_path}/open").count() == 5


def test_live_ingests_pending_inbox_files(spark, source, depot, tmp_path):
    write_rows(
        TIMETABLE, depot.rows[TIMETABLE], tmp_path / "inbox" / TIMETABLE / "1.parquet"
    )
    path_args = ["--inbox", f"{tmp_path}/inbox", "--target", f"{tmp_path}/live"]
    assert main(["live", "timetable", *source, *path_args]) == 0
    assert VersionedTable(spark, f"{tmp_path}/live/timetable").read().count() == 25


def test_database_limits_are_passed_to_jdbc_reader(spark, empty, tmp_path, monkeypatch):
    db_configs = []
    monkeypatch.setattr(
        cli, "database_sources", lambda _, config: db_configs.append(config) or empty
    )
    # Placeholder JDBC URL.
    command = ["query", "open_volume", "--source", "jdbc:mysql://db.example/depot"]
    with pytest.raises(SystemExit):
        main(command)
    limit_args = [
        "--db-connect-timeout",
        "2",
        "--db-read-timeout",
        "9",
        "--db-max-connections",
        "3",
    ]
    assert main([*command, *limit_args, "--snapshots", str(tmp_path)]) == 0
    properties = db_configs[0].jdbc_properties()
    assert (properties["connectTimeout"], properties["queryTimeout"]) == ("2000", "9")
    assert db_configs[0].max_connections == 3
