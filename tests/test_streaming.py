"""Check that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_fleet
from tests.builders import HEADER, at, collect_tuples
from tests.comparison import assert_same_rows, run_sql
from wattwake.functions.readings import READING_COLUMNS
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.ingest.job import ingest_folders
from wattwake.sources.tables import read_tables, stream_table
from wattwake.sql_definitions import load_sql_definition
from wattwake.streaming.job import StreamJob
from wattwake.streaming.live_logger import LiveLogger, SilentSensorAlerts
from wattwake.streaming.logger_service import LoggerService
from wattwake.streaming.monitor_store import MonitorStore
from wattwake.streaming.queries import SERVICE_CODES
from wattwake.streaming.registries import LatestValues, ServiceRegistry
from wattwake.streaming.signals import LateChangeAudit, PathWatches, UnderwaySessions
from wattwake.streaming.snapshots import (
    EngineMeter,
    FleetEfficiencyCurve,
    QualityAlerts,
)
from wattwake.streaming.uploads import UploadIngest

# Query name -> (job class, streaming source table, other input tables, whether the job takes a MonitorConfig).
JOBS = {
    "stream_logger_service": (LoggerService, "value_changes", ["logger_runs"], True),
    "stream_monitor_store": (MonitorStore, "bus_messages", ["service_events"], True),
    "logger_stream_to_daily_logs": (LiveLogger, "value_changes", ["logger_runs"], True),
    "stream_silent_sensor_alerts": (
        SilentSensorAlerts,
        "value_changes",
        ["logger_runs"],
        True,
    ),
    "stream_engine_meter": (EngineMeter, "sensor_log", [], False),
    "stream_underway_sessions": (UnderwaySessions, "value_changes", [], True),
    "stream_late_change_audit": (LateChangeAudit, "value_changes", [], False),
    "stream_quality_alerts": (QualityAlerts, "sensor_log", [], False),
    "stream_path_watches": (
        PathWatches,
        "value_changes",
        ["path_watches", "service_events"],
        False,
    ),
    "stream_csv_file_ingest": (UploadIngest, "log_files", [], False),
    "stream_latest_values": (LatestValues, "value_changes", [], True),
    "stream_service_presence": (ServiceRegistry, "service_events", [], True),
    "stream_fleet_efficiency_curve": (FleetEfficiencyCurve, "sensor_log", [], False),
}
RECEIVED_AT_INDEX = 3


def deliveries(table: str) -> list[list[tuple]]:
    """Split a table into three batches. Value changes are in arrival order, except for some delayed to the last batch.

    The largest vessel has no delayed changes, so its runs are only extended incrementally and never recomputed.
    """
    rows = odd_fleet.make_tables()[table]
    if table != "value_changes":
        return [rows[0::3], rows[1::3], rows[2::3]]
    delayed, rest = [], []
    for index, row in enumerate(sorted(rows, key=lambda row: row[RECEIVED_AT_INDEX])):
        (delayed if index % 2 and row[1] != 1 else rest).append(row)
    return [
        rest[: len(rest) // 4],
        rest[len(rest) // 4 : -len(rest) // 4],
        rest[-len(rest) // 4 :] + delayed,
    ]


def run_with_a_crash(spark, name: str, static_dir: str, work_dir: Path) -> StreamJob:
    """Run a job over three micro-batches with simulated crashes.

    The first batch crashes during its last write, and the second before Spark commits it to the checkpoint.
    """
    job_class, table, other_tables, takes_config = JOBS[name]
    static, streamed = (
        (other_tables, []) if job_class is PathWatches else ([], other_tables)
    )
    config = MonitorConfig.load(spark, static_dir).with_codes(
        SERVICE_CODES if job_class is LoggerService else {}
    )

    def create_job() -> StreamJob:
        inputs = read_tables(spark, static_dir, *static) + [
            stream_table(spark, str(work_dir), src) for src in streamed
        ]
        job = job_class(spark, str(work_dir / "job"), *inputs, *[config] * takes_config)
        job.compact_every = 3
        return job

    def write_batch(batch_id: int) -> None:
        odd_fleet.write_tables(
            {src: deliveries(src)[batch_id] for src in (table, *streamed)},
            work_dir,
            batch_id,
        )

    def run_and_crash(batch_id: int) -> None:
        create_job().start(stream_df).awaitTermination()
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            (work_dir / "job" / "checkpoint" / "commits" / commit_file).unlink(
                missing_ok=True
            )

    write_batch(0)
    stream_df = stream_table(spark, str(work_dir), table, files_per_batch=1)
    run_and_crash(0)
    max((work_dir / "job").rglob("_SUCCESS"), key=os.path.getmtime).unlink()
    write_batch(1)
    run_and_crash(1)
    write_batch(2)
    job = create_job()
    job.compact()
    job.catch_up(stream_df)
    return job


@pytest.fixture(scope="module")
def finished(
    request, spark, odd_fleet_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the jobs needed by the selected tests concurrently and yield their futures."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "finished" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(
            run_with_a_crash, spark, name, odd_fleet_dir, tmp_path_factory.mktemp(name)
        )
        for name in dict.fromkeys(case["name"] for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def changes(odd_fleet_dir):
    return run_sql(load_sql_definition("routed_changes"), odd_fleet_dir).to_pandas()


@pytest.mark.parametrize("name", JOBS)
def test_streaming_result_matches_batch_definition(finished, odd_fleet_dir, name):
    job = finished[name].result()
    result_df = job.log_contents() if isinstance(job, LoggerService) else job.result()
    assert_same_rows(
        result_df.toArrow(), run_sql(load_sql_definition(name), odd_fleet_dir)
    )


@pytest.mark.parametrize("name", ["stream_logger_service"])
def test_retention_removes_expired_logs_and_keeps_others_intact(finished, name):
    job = finished[name].result()
    logs = set(
        collect_tuples(
            job.log_contents(), "vessel_id", "file_name", "row_count", "removed_at"
        )
    )
    files = Path(job.log_folder).glob("*/*")
    on_disk = {
        (int(file.parent.name), file.name, len(file.read_text().splitlines()) - 1, None)
        for file in files
    }
    assert on_disk == {log for log in logs if log[-1] is None} != logs
    removed_paths = {
        path
        for path, removed in collect_tuples(job.expired_logs(), "path", "removed")
        if removed
    }
    assert {
        f"{vessel_id}/{file}" for vessel_id, file, _, _ in logs - on_disk
    } <= removed_paths


@pytest.mark.parametrize("name", ["stream_monitor_store"])
def test_streaming_monitor_emits_same_changes_as_batch_monitor(
    finished, odd_fleet_dir, name
):
    expected = run_sql(load_sql_definition("bus_monitor_callbacks"), odd_fleet_dir)
    assert_same_rows(
        finished[name].result().changes().select(*expected.column_names).toArrow(),
        expected,
    )


@pytest.mark.parametrize("name", ["logger_stream_to_daily_logs"])
def test_logger_writes_snapshots_exactly_once_and_counts_late_changes(
    finished, spark, changes, tmp_path, name
):
    job = finished[name].result()
    columns = ("vessel_id", "ts", *READING_COLUMNS)
    assert collect_tuples(
        ingest_folders(spark, job.log_folder, str(tmp_path)).rows, *columns
    ) == collect_tuples(job.result(), *columns)
    late_changes = changes[changes.code.notna() & ~changes.on_time]
    assert dict(collect_tuples(job.late_counts())) == dict(
        late_changes.vessel_id.value_counts()
    )


@pytest.mark.parametrize("name", ["stream_late_change_audit"])
def test_audit_records_each_late_change_exactly_once(finished, changes, name):
    late_rows = collect_tuples(finished[name].result().late_changes(), "event_id")
    assert [row[0] for row in late_rows] == sorted(changes.event_id[~changes.on_time])


@pytest.mark.parametrize("name", ["stream_service_presence"])
def test_registry_filters_by_service_class(finished, name):
    registry = finished[name].result()
    gps_services = [
        row for row in collect_tuples(registry.result()) if row[2] == "com.example.gps"
    ]
    assert (
        gps_services
        and collect_tuples(registry.result("com.example.gps")) == gps_services
    )


def test_flushed_run_is_corrected_when_logger_resumes(spark, tmp_path):
    def make_change(event_id: int, second: float, value: float) -> tuple:
        return event_id, 1, at(second), at(second), "a.b.c", "/Soc", value, None

    def read_log_entries() -> list[str]:
        lines = (tmp_path / "logs" / "1" / "log_20250101.csv").read_text().splitlines()
        assert lines[0] == HEADER
        return [" ".join(line[14:].split(",")[:2]) for line in lines[1:]]

    odd_fleet.write_tables(
        {"logger_runs": [(1, 1, at(0), at(130), True, None, None, None)]}, tmp_path
    )
    runs_df = stream_table(spark, str(tmp_path), "logger_runs")
    job = LiveLogger(
        spark, str(tmp_path), runs_df, MonitorConfig({"a.b.c": {"/Soc": "soc"}})
    )
    odd_fleet.write_tables(
        {"value_changes": [make_change(1, 2.2, 80), make_change(2, 2.7, 81)]},
        tmp_path,
        0,
    )
    query = job.start(
        stream_table(spark, str(tmp_path), "value_changes"), every_seconds=0.1
    )
    query.processAllAvailable()
    job.stop(query)
    assert read_log_entries() == ["00:00 nan", "00:03 81.0", "01:03 81.0", "02:03 81.0"]

    odd_fleet.write_tables(
        {"value_changes": [make_change(3, 20, 81), make_change(4, 30, 82)]}, tmp_path, 1
    )
    job.catch_up(stream_table(spark, str(tmp_path), "value_changes"))
    assert read_log_entries() == ["00:00 nan", "00:03 81.0", "00:31 82.0", "01:31 82.0"]


def test_incremental_folder_ingest_matches_batch_ingest(spark, tmp_path):
    def upload(path: str, text: str) -> None:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)

    root = tmp_path / "my logs"
    job = UploadIngest(spark, str(root / "job"))
    upload("1/sea trial (1).csv", f"{HEADER}\n{at(0)},90\nnot a time")
    upload("1/_trial.csv", f"{HEADER}\n{at(0)},85")
    upload("1/empty.csv", "")
    upload("1/old/a.csv", f"{HEADER}\n{at(0)},80")
    upload("007/b.csv", f"{HEADER}\n{at(0)},70")
    for large_file in ("1/video.bin", "processed_data/export.csv"):
        upload(large_file, "")
        os.truncate(root / large_file, 3 * 2**30)
    assert job.load_news(str(root), files_per_load=3) == 6

    upload("1/sea trial (1).csv", f"{HEADER}\n{at(0)},90\n{at(1)},89\nnot a time")
    upload("2/törn.csv", f"{HEADER}\n,60")
    # An uploaded file may keep its original modification time from the vessel, which can be years old.
    os.utime(root / "2" / "törn.csv", (1e9, 1e9))
    job = UploadIngest(spark, str(root / "job"))
    assert [job.load_news(str(root)), job.load_news(str(root))] == [2, 0]
    assert collect_tuples(job.result(), "vessel_id", "log_date", "row_count") == [
        (1, at(0).date(), 3),
        (2, None, 1),
    ]
    incremental_ledger = job.ledger()
    batch_ledger = ingest_folders(spark, str(root), str(root / "job" / "batch"))
    for view in ("rows", "files", "quarantine"):
        assert collect_tuples(getattr(incremental_ledger, view)) == collect_tuples(
            getattr(batch_ledger, view)
        )
