"""Tests for the live logger: runs that start and stop mid-stream, and micro-batch cost after a long history."""

import pytest

from tests import odd_fleet
from tests.builders import at, collect_tuples
from tests.executions import executed, metric_totals
from wattwake.plans.bus.config import MonitorConfig
from wattwake.settings import LoggerSettings
from wattwake.sources.commit_table import PERIOD_DAYS_SETTING
from wattwake.sources.tables import stream_table
from wattwake.streaming.live_logger import LiveLogger, SilentSensorAlerts
from wattwake.streaming.logger_service import LoggerService
from wattwake.streaming.snapshots import QualityAlerts

SECONDS_PER_DAY = 86_400
CONFIG = MonitorConfig({"a.b.c": {"/Soc": "soc", "/Temp": 'Temp, "C"'}})


def change(
    second: float, value: float, path: str = "/Soc", vessel: int = 1, delay: float = 0
) -> tuple:
    return (
        round(second) * 100 + vessel,
        vessel,
        at(second),
        at(second + delay),
        "a.b.c",
        path,
        value,
        None,
    )


def run(run_id: int, start: float, end: float | None = None) -> tuple:
    return run_id, 1, at(start), at(end), end is not None, None, None, None


class StreamInputFolder:
    """A streaming source folder. Each send adds one file of value changes and one of logger runs."""

    def __init__(self, spark, folder):
        self.folder, self.parts = folder, 0
        self.send([], [])
        self.changes, self.runs = (
            stream_table(spark, str(folder), name)
            for name in ("value_changes", "logger_runs")
        )

    def send(self, changes: list[tuple], runs: list[tuple]) -> None:
        odd_fleet.write_tables(
            {"value_changes": changes, "logger_runs": runs},
            self.folder / "draft",
            self.parts,
        )
        for staged_file in (self.folder / "draft").glob("*/*"):
            (self.folder / staged_file.parent.name).mkdir(exist_ok=True)
            staged_file.rename(self.folder / staged_file.parent.name / staged_file.name)
        self.parts += 1


@pytest.fixture
def feed(spark, tmp_path) -> StreamInputFolder:
    (tmp_path / "draft").mkdir()
    return StreamInputFolder(spark, tmp_path)


def test_service_logs_open_and_new_runs_and_deletes_own_expired_logs_on_clean_stop(
    spark, feed, tmp_path
):
    def read_log_lines(day: str) -> list[str]:
        return [
            line.partition("T10:")[2] or line
            for line in (log_dir / f"log_2025{day}.csv").read_text().splitlines()
        ]

    log_dir = tmp_path / "logs" / "1"
    log_dir.mkdir(parents=True)
    (log_dir / "log_20240101.csv").write_text("not written by the service")
    service = LoggerService(
        spark,
        str(tmp_path),
        feed.runs,
        CONFIG,
        LoggerSettings(buffer_size=1),
        days_to_keep=2,
    )
    feed.send([change(2, 80), change(3, 21, "/Temp"), change(90, 79)], [run(1, 0)])
    query = service.start_buffered(feed.changes)
    query.processAllAvailable()
    expected_lines = [
        'timestamp,soc,"Temp, ""C"""',
        "00:00,nan,nan",
        "00:03,80.0,nan",
        "00:04,80.0,21.0",
        "01:04,80.0,21.0",
    ]
    assert read_log_lines("0101") == expected_lines

    feed.send([], [run(1, 0, 95), run(2, 3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY + 5)])
    query.processAllAvailable()
    assert sorted(file.name for file in log_dir.iterdir()) == [
        "log_20240101.csv",
        "log_20250104.csv",
    ]
    service.stop(query)
    assert collect_tuples(service.expired_logs(), "path", "last_ts", "removed") == [
        ("1/log_20250101.csv", at(91), True)
    ]


def test_silent_sensor_alert_stays_open_until_sensor_recovers(spark, feed, tmp_path):
    alerts = SilentSensorAlerts(
        spark, str(tmp_path), feed.runs, MonitorConfig({"a.b.c": {"/Soc": "soc"}})
    )
    columns = ("silent_from", "silent_until", "silent_seconds", "recovered")
    feed.send([change(10, 80), change(400, 1, "/Other")], [run(1, 0)])
    alerts.start(feed.changes).awaitTermination()
    assert collect_tuples(alerts.result(), *columns) == [(at(10), None, 380, False)]
    feed.send([change(500, 80), change(600, 1, "/Other")], [])
    alerts.start(feed.changes).awaitTermination()
    assert collect_tuples(alerts.result(), *columns) == [(at(10), at(500), 490, True)]


def test_late_event_after_300_days_reprocesses_one_run_and_reads_only_affected_partitions(
    spark, feed, tmp_path
):
    job = LiveLogger(spark, str(tmp_path), feed.runs, CONFIG)
    history = [
        change(day * SECONDS_PER_DAY + second, second)
        for day in range(300)
        for second in range(0, 400, 2)
    ]
    late_changes = [change(0, 1, vessel=vessel, delay=60) for vessel in range(2, 52)]
    feed.send(
        history + late_changes,
        [
            run(day, day * SECONDS_PER_DAY, day * SECONDS_PER_DAY + 300)
            for day in range(300)
        ],
    )
    job.start(feed.changes).awaitTermination()

    # Corrupt the other periods' files to verify partition pruning: reading any of them fails the test.
    affected_periods = {
        (at(day * SECONDS_PER_DAY).date() - at(0).date().replace(year=1970)).days
        // 32
        * 32
        for day in (5, 300)
    }
    unrelated_files = [
        file
        for file in tmp_path.glob("*/*/*/period=*/*.parquet")
        if int(file.parent.name[7:-3]) not in affected_periods
    ]
    for file in unrelated_files:
        file.write_text("unreadable")
    feed.send(
        [change(5 * SECONDS_PER_DAY + 1, -1), change(300 * SECONDS_PER_DAY + 100, 1)],
        [run(300, 300 * SECONDS_PER_DAY)],
    )
    job.catch_up(feed.changes)
    rewritten_df = spark.read.parquet(
        *[str(path) for path in tmp_path.glob("snapshots/*/commit=1")]
    )
    assert len(unrelated_files) >= 24 and collect_tuples(
        rewritten_df.select("run_id").distinct()
    ) == [(5,), (300,)]
    assert spark.read.parquet(str(tmp_path / "late_counts")).count() == 50


def test_batch_scans_only_its_own_daily_state_partition(spark, tmp_path):
    def process_batch(days: range, part: int) -> None:
        rows = [
            (
                1,
                f"{part}.csv",
                day,
                at(day * SECONDS_PER_DAY),
                90.0,
                0.0,
                0.0,
                0.0,
                0.0,
                0.0,
            )
            for day in days
        ]
        odd_fleet.write_tables({"sensor_log": rows}, tmp_path, part)
        QualityAlerts(session, str(tmp_path)).catch_up(
            stream_table(session, str(tmp_path), "sensor_log")
        )

    session = spark.newSession()
    session.conf.set(PERIOD_DAYS_SETTING, "1")
    process_batch(range(300), 0)
    with executed(spark) as plan_nodes:
        process_batch(range(150, 151), 1)
    assert max(metric_totals(plan_nodes, "Scan parquet")) == 2
