"""Run the telemetry jobs from the command line."""

import argparse
import logging
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattwake.catalog import named_queries
from wattwake.plans.archive import maintenance
from wattwake.plans.archive.file_retention import WorkingCopy
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.flagged import job as flagged_job
from wattwake.plans.ingest.current_profile import profile_files, spot_check
from wattwake.plans.ingest.job import BadTimestampError, ingest_files, ingest_folders
from wattwake.plans.ingest.validation import UnusableFolderError, validate_files
from wattwake.plans.strict import job as strict_job
from wattwake.session import build_session
from wattwake.settings import LOGGER, RETENTION_DAYS, LoggerSettings
from wattwake.sources.log_folders import read_log_folders
from wattwake.sources.tables import (
    FILES_PER_BATCH,
    read_table,
    stream_table,
    write_table,
)
from wattwake.streaming.job import StreamJob
from wattwake.streaming.live_logger import LiveLogger
from wattwake.streaming.logger_service import LoggerService
from wattwake.streaming.uploads import FILES_PER_LOAD, UploadIngest

logger = logging.getLogger("wattwake")

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if a log folder is missing or unusable, and 2 for wrong usage."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(options.log_level)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    if options.command == "logger":
        try:
            options.settings = LoggerSettings(
                options.buffer_size, options.min_interval, options.max_interval
            )
        except ValueError as error:
            parser.error(str(error))
    try:
        options.run(build_session(options.master), options)
    except (FileNotFoundError, UnusableFolderError, BadTimestampError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data folder, and show or store its result."""
    result = named_queries()[options.name](spark, options.data)
    (write_table(result, options.out, options.name) if options.out else result).show()


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the header of every log file."""
    validate_files(_read_log_files(spark, options), options.out).groupBy(
        "status"
    ).count().show()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load log folders into a typed table and a quarantine."""
    ledger = ingest_folders(
        spark, options.root, options.out, options.vessel, options.strict_timestamps
    )
    ledger.entries.groupBy("kind").count().show()


def _strict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the strict analysis on log folders."""
    strict_job.analyse_folders(
        spark, options.root, options.out, options.vessel
    ).orderBy("vessel_id").show()


def _flagged(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the flagged analysis on log folders and export the processed log."""
    summary = flagged_job.analyse_folders(
        spark, options.root, options.log_level, options.out, options.vessel
    )
    summary.orderBy("vessel_id").show()


def _current(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile the battery current of every log file, and spot-check each folder."""
    files = _read_log_files(spark, options)
    profile_files(files, options.out)
    write_table(spot_check(files), options.out, "current_spot_check").orderBy(
        "vessel_id"
    ).show()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the files of log folders into an archive table."""
    uploads = ingest_files(_read_log_files(spark, options), options.out)
    maintenance.merge_uploads(maintenance.Archive(spark, options.archive), uploads)


def _retain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop expired days from an archive table, and list the folders that it then no longer reads."""
    archive = maintenance.Archive(spark, options.archive)
    maintenance.apply_retention(archive, options.days).groupBy("action").sum(
        "row_count"
    ).show()
    print(*archive.table.obsolete_folders(), sep="\n")


def _sweep(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a data folder's uploads as log folders, and remove the expired daily logs from that copy."""
    copy = WorkingCopy(read_table(spark, options.data, "log_files"), options.out)
    copy.sweep(read_table(spark, options.data, "logger_runs"), options.days).groupBy(
        "action"
    ).count().show()
    print(f"the swept folders are in {copy.root}")


def _logger(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a data folder's streams of value changes and logger runs into daily CSV logs."""
    changes, runs = (
        stream_table(spark, options.data, name, options.files_per_batch)
        for name in ("value_changes", "logger_runs")
    )
    given = (
        spark,
        options.out,
        runs,
        MonitorConfig.load(spark, options.data),
        options.settings,
        options.log_folder,
    )
    job = (
        LiveLogger(*given)
        if options.keep_days is None
        else LoggerService(*given, options.keep_days)
    )
    if options.follow:
        _run_until_signalled(job, job.start_buffered(changes))
    else:
        job.catch_up(changes)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files that are new or have changed in log folders since the last call."""
    job = UploadIngest(spark, options.out)
    job.load_news(options.root, options.files_per_load)
    if options.every:
        stopping = _stop_request()
        while not stopping.wait(options.every):
            job.load_news(options.root, options.files_per_load)


def _read_log_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_log_folders(spark, options.root, options.vessel, out=options.out)


def _stop_request() -> threading.Event:
    """An event that SIGINT and SIGTERM set."""
    stopping = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stopping.set())
    return stopping


def _run_until_signalled(job: StreamJob, query: StreamingQuery) -> None:
    """Wait for a request to stop, then stop in an orderly way. A failure of the query is raised."""
    stopping = _stop_request()
    while query.isActive and not stopping.wait(1):
        pass
    if failure := query.exception():
        raise failure
    job.stop(query)


def _milliseconds(text: str) -> int:
    return round(float(text) * 1000)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattwake", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--log-level",
        default="INFO",
        type=str.upper,
        choices=["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"],
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Command, *inputs: str, needs_out: bool | None = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in inputs:
            added.add_argument(name, **_ARGUMENTS[name])
        if needs_out is not None:
            added.add_argument(
                "--out", required=needs_out, help="folder for the results"
            )
        return added

    query = command(_query, "--data", needs_out=False)
    query.add_argument(
        "name",
        choices=list(named_queries()),
        metavar="NAME",
        help="see the command 'list'",
    )
    for run in (_validate, _strict, _current):
        command(run, "root", "--vessel")
    command(_ingest, "root", "--vessel", "--strict-timestamps")
    command(_flagged, "root", "--vessel", needs_out=False)
    command(_merge, "root", "--vessel", "--archive")
    command(_retain, "--archive", "--days", needs_out=None)
    command(_sweep, "--data", "--days")
    intervals = ("--buffer-size", "--min-interval", "--max-interval")
    command(
        _logger,
        "--data",
        "--log-folder",
        *intervals,
        "--keep-days",
        "--files-per-batch",
        "--follow",
    )
    command(_watch, "root", "--every", "--files-per-load")
    return parser


_ARGUMENTS = {
    "root": {"help": "folder with one folder of CSV logs per vessel, named by its id"},
    "--vessel": {"type": int, "help": "read ROOT itself as the folder of this vessel"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--archive": {"required": True, "help": "folder of the archive table"},
    "--days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "days to keep (default: %(default)s)",
    },
    "--strict-timestamps": {
        "action": "store_true",
        "help": "fail on a timestamp that cannot be parsed",
    },
    "--log-folder": {"help": "folder for the daily logs (default: OUT/logs)"},
    "--buffer-size": {
        "type": int,
        "default": LOGGER.buffer_size,
        "help": "snapshots between two writes",
    },
    "--min-interval": {
        "type": _milliseconds,
        "default": LOGGER.min_interval_ms,
        "help": "least seconds between snapshots",
    },
    "--max-interval": {
        "type": _milliseconds,
        "default": LOGGER.max_interval_ms,
        "help": "seconds without a change before a heartbeat",
    },
    "--keep-days": {
        "type": int,
        "help": "run as a service: log every listed code, sweep older logs at stops",
    },
    "--files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "input files of one batch at most",
    },
    "--files-per-load": {
        "type": int,
        "default": FILES_PER_LOAD,
        "help": "log files of one commit, roughly",
    },
    "--follow": {"action": "store_true", "help": "keep running until interrupted"},
    "--every": {
        "type": float,
        "help": "keep running, and look for new files every so many seconds",
    },
}
