"""Tests for the on-disk output and idempotency of the archive jobs."""

import math
from pathlib import Path

from pyspark.sql import functions as F

from tests.builders import HEADER, START, at, frame, make_sensor_log, collect_tuples
from wattwake.functions.readings import READING_COLUMNS, finite_readings
from wattwake.operators.track import daily_tracks
from wattwake.plans.archive.daily_logs import build_log_manifest, write_daily_logs
from wattwake.plans.archive.daily_totals import (
    daily_totals,
    open_daily_totals,
    refresh_daily_totals,
)
from wattwake.plans.archive.file_retention import WorkingCopy
from wattwake.plans.archive.maintenance import Archive, apply_retention, merge_uploads
from wattwake.plans.ingest.job import ingest_files, ingest_folders
from wattwake.sources.tables import read_table

SECONDS_PER_DAY = 86_400
SECONDS_TO_MIDNIGHT = 14 * 3600


def motoring(spark, seconds: list, file: str = "log.csv"):
    return make_sensor_log(
        spark, [(second, 52, -20, 60, 22, 2) for second in seconds], file=file
    )


def ingest_texts(spark, output_dir: Path, **contents: str):
    files = [
        (n, 1, f"{name}.csv", START, text)
        for n, (name, text) in enumerate(contents.items())
    ]
    return ingest_files(frame(spark, files, "log_files"), str(output_dir))


def test_merge_uploads_is_idempotent(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    existing_dfs = [
        motoring(spark, [1, 2], f"{name}.csv")
        for name in ("emptied", "resent", "unloadable")
    ]
    archive.add(existing_dfs[0].union(existing_dfs[1]).union(existing_dfs[2]))
    uploads = ingest_texts(
        spark,
        tmp_path,
        emptied=HEADER,
        resent=f"{HEADER}\n,1e999",
        new=f"{HEADER}\n,7",
        unloadable="?",
    )
    retained_rows = [("unloadable.csv", 90, "kept")] * 2
    for origin in ("added", "replaced"):
        merged = collect_tuples(
            merge_uploads(archive, uploads), "source_file", "soc", "origin"
        )
        assert merged == [
            ("new.csv", 7, origin),
            ("resent.csv", None, "replaced"),
            *retained_rows,
        ]


def test_retention_keeps_whole_recent_days_and_undated_rows(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add(
        motoring(
            spark,
            [
                None,
                SECONDS_TO_MIDNIGHT - 1,
                SECONDS_TO_MIDNIGHT,
                SECONDS_TO_MIDNIGHT + 3 * SECONDS_PER_DAY - 1,
            ],
        )
    )
    apply_retention(archive, days_to_keep=2)
    assert collect_tuples(archive.read(), "line_no") == [(2,), (4,), (5,)]
    assert (
        collect_tuples(apply_retention(archive, days_to_keep=2), "action")
        == [("keep",)] * 3
    )
    assert archive.table.commits() == [0, 1]


def test_retention_does_not_rewrite_retained_partitions_and_cleanup_deletes_expired_files(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    inactive_vessel_df = make_sensor_log(spark, [(0, 52, 0, 60, 22, 0)], vessel=2)
    archive.add(
        motoring(spark, [0, 100 * SECONDS_PER_DAY, 200 * SECONDS_PER_DAY]).union(
            inactive_vessel_df
        )
    )
    latest_files = archive.read(
        frame(spark, [(at(200 * SECONDS_PER_DAY).date(),)], "log_date date")
    ).inputFiles()
    apply_retention(archive)
    archive.table.clean_up()
    assert len(latest_files) == 1 and latest_files[0] in archive.read().inputFiles()
    on_disk_df = (
        spark.read.option("recursiveFileLookup", True)
        .parquet(archive.table.path)
        .dropna(subset="vessel_id")
    )
    assert collect_tuples(on_disk_df, "vessel_id", "ts") == [
        (1, at(200 * SECONDS_PER_DAY)),
        (2, at(0)),
    ]


def test_late_file_refresh_includes_next_day_and_is_idempotent(spark, tmp_path):
    log_df = motoring(
        spark, [SECONDS_TO_MIDNIGHT + 10, SECONDS_TO_MIDNIGHT + 20, 5 * SECONDS_PER_DAY]
    ).union(motoring(spark, [9 * SECONDS_PER_DAY], "gone.csv"))
    table = open_daily_totals(spark, str(tmp_path / "totals"))
    table.replace(daily_totals(log_df))
    uploads = ingest_texts(
        spark,
        tmp_path,
        late=f"{HEADER}\n{at(SECONDS_TO_MIDNIGHT - 5)},90,52,-20",
        gone=HEADER,
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.add(log_df.union(motoring(spark, [400 * SECONDS_PER_DAY], "far.csv")))
    # Corrupt an unrelated day's partition to verify pruning: the refresh fails if it reads that partition.
    (unrelated_file,) = archive.read(
        frame(spark, [(at(400 * SECONDS_PER_DAY).date(),)], "log_date date")
    ).inputFiles()
    Path(unrelated_file.removeprefix("file://")).write_text("unreadable")
    refreshed = collect_tuples(
        refresh_daily_totals(table, archive, uploads),
        "log_date",
        "engine_seconds",
        "change",
    )
    assert [row[1:] for row in refreshed] == [
        (0, "inserted"),
        (25, "updated"),
        (0, "unchanged"),
        (None, "deleted"),
    ]
    assert (
        collect_tuples(refresh_daily_totals(table, archive, uploads), "change")
        == [("unchanged",)] * 3
    )
    assert table.commits() == [0, 1]


def test_daily_logs_round_trip_timestamps_and_readings(spark, odd_fleet_dir, tmp_path):
    edge_case_df = make_sensor_log(
        spark, [(0.000001, 1e-300, -1 / 3, 1e22, math.pi, 0.1 + 0.2)], vessel=99
    )
    log_df = read_table(spark, odd_fleet_dir, "sensor_log").union(edge_case_df)
    write_daily_logs(log_df, str(tmp_path / "logs"))
    result = ingest_folders(spark, str(tmp_path / "logs"), str(tmp_path))
    columns = ("vessel_id", "ts", *READING_COLUMNS)
    assert collect_tuples(result.rows, *columns) == collect_tuples(
        log_df.withColumns(finite_readings()), *columns
    )
    assert (
        tmp_path / "logs" / "6" / "undated.csv"
    ).read_text() == f"{HEADER}\n,nan,nan,nan,nan,nan,nan\n"


def test_skewed_day_is_split_but_written_as_one_file_and_overwritten_on_rerun(
    strained_spark, tmp_path
):
    for row_count in (900, 700):
        log_df = motoring(
            strained_spark, [*reversed(range(row_count)), SECONDS_PER_DAY]
        )
        assert daily_tracks(log_df).is_cut is not None
        write_daily_logs(log_df, str(tmp_path))
        skewed_day_file, _ = sorted((tmp_path / "1").iterdir())
        timestamps = [
            line.partition(",")[0] for line in skewed_day_file.read_text().splitlines()
        ]
        assert timestamps == [
            "timestamp",
            *[at(second).isoformat() for second in range(row_count)],
        ]
    manifest = collect_tuples(
        build_log_manifest(strained_spark, str(tmp_path)),
        "file_name",
        "row_count",
        "last_ts",
    )
    assert manifest == [
        ("log_20250101.csv", 700, at(699)),
        ("log_20250102.csv", 1, at(SECONDS_PER_DAY)),
    ]


def test_file_retention_deletes_only_expired_daily_logs_from_working_copy(
    spark, tmp_path
):
    age_days_by_path = {
        "log_old.csv": 11,
        "log_edge.csv": 10,
        "trial.csv": 11,
        "old/log_1.csv": 11,
        "../../log_escape.csv": 11,
    }
    age_days_by_path |= {f"log_old{n:02}.csv": 12 for n in range(50)}
    files = [
        (n, 1, path, at(-age * SECONDS_PER_DAY), "text")
        for n, (path, age) in enumerate(age_days_by_path.items())
    ]
    runs = [
        (1, 1, START, START, True, None, None, None),
        (2, 1, START, at(SECONDS_PER_DAY), None, None, None, None),
    ]
    working_copy = WorkingCopy(frame(spark, files, "log_files"), str(tmp_path))
    for expected in (
        [(path,) for path in age_days_by_path if path.startswith("log_old")],
        [],
    ):
        working_copy.sweep(frame(spark, runs, "logger_runs"), days_to_keep=10)
        plan_df = spark.read.parquet(str(tmp_path / "sweep"))
        assert (
            collect_tuples(plan_df.where(F.col("action") == "delete"), "file_path")
            == expected
        )
        root = Path(working_copy.root.removeprefix("file:"))
        remaining_files = {
            str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()
        }
        assert remaining_files == {
            "1/log_edge.csv",
            "1/trial.csv",
            "1/old/log_1.csv",
            "renamed/4",
        }
