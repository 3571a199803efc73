"""End-to-end CLI tests, from log folders to exit status."""

import threading

import pytest

from tests import odd_fleet
from tests.builders import HEADER, at
from wattwake import cli
from wattwake.catalog import named_queries
from wattwake.cli import main
from wattwake.plans.archive.maintenance import Archive


@pytest.fixture
def boat(spark, tmp_path):
    folder = tmp_path / "logs" / "7"
    folder.mkdir(parents=True)
    lines = [f"{at(second)},90,52,-20,60.000{second},22,2" for second in range(4)]
    (folder / "log_20250101.csv").write_text("\n".join([HEADER, *lines]))
    return folder


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )


def test_single_vessel_folder_is_analysed_in_place(boat, spark):
    assert main(["flagged", str(boat), "--vessel", "7"]) == 0
    assert (
        spark.read.parquet(str(boat / "processed_data" / "summary")).first().data_points
        == 4
    )


def test_folders_are_merged_into_a_new_archive(boat, spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    assert (
        main(
            [
                "merge",
                str(boat.parent),
                "--archive",
                archive_path,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert main(["retain", "--archive", archive_path, "--days", "1"]) == 0
    assert Archive(spark, archive_path).read().count() == 4


def test_missing_and_unusable_folders_exit_with_status_1(boat, tmp_path):
    assert (
        main(["strict", str(tmp_path / "absent"), "--out", str(tmp_path / "out")]) == 1
    )
    (boat.parent / "8").mkdir()
    assert (
        main(
            [
                "strict",
                str(boat.parent / "8"),
                "--vessel",
                "8",
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert main(["validate", str(boat.parent), "--out", str(tmp_path / "out")]) == 1


def test_logger_in_follow_mode_runs_until_stopped_then_flushes(
    spark, tmp_path, monkeypatch
):
    class StopAfterFirstCommit(threading.Event):
        def wait(self, timeout: float) -> bool:
            super().wait(0.1)
            return (tmp_path / "out" / "checkpoint" / "commits" / "0").exists()

    tables = {
        "monitor_list": [("a.b.c", "/Soc", "soc", None)],
        "ignored_services": [],
        "logger_runs": [(1, 1, at(0), None, None, None, None, None)],
        "value_changes": [
            (n, 1, at(n), at(n), "a.b.c", "/Soc", float(n), None) for n in (1, 5)
        ],
    }
    odd_fleet.write_tables(tables, tmp_path)
    monkeypatch.setattr(cli, "_stop_request", StopAfterFirstCommit)
    assert (
        main(
            [
                "logger",
                "--data",
                str(tmp_path),
                "--out",
                str(tmp_path / "out"),
                "--follow",
            ]
        )
        == 0
    )
    assert (
        len(
            (tmp_path / "out" / "logs" / "1" / "log_20250101.csv")
            .read_text()
            .splitlines()
        )
        == 3
    )


def test_logger_rejects_invalid_intervals_before_starting(tmp_path):
    with pytest.raises(SystemExit):
        main(
            [
                "logger",
                "--data",
                str(tmp_path),
                "--out",
                str(tmp_path / "out"),
                "--min-interval",
                "0.1",
            ]
        )
    assert not (tmp_path / "out").exists()
