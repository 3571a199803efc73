"""Ingest log files incrementally as vessels upload them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.functions.clock import to_date
from wattwake.plans.ingest.parsing import (
    INGEST_RESULT_SCHEMA,
    IngestResult,
    parse_files,
)
from wattwake.plans.ingest.validation import log_skipped_files
from wattwake.sources.log_folders import file_id, list_files, resolve_root, read_files
from wattwake.sources.storage import stage, staging_scope
from wattwake.streaming.job import StreamJob

FILES_PER_LOAD = 100_000
_ARRIVALS_SCHEMA = (
    "file_id bigint, vessel_id bigint, log_date date, source_file string, row_count bigint, "
    "first_ts timestamp_ntz, last_ts timestamp_ntz, loaded_on date"
)
_FILE_VERSIONS_SCHEMA = (
    "file_id bigint, modified_us bigint, size bigint, loaded_on date"
)


class UploadIngest(StreamJob):
    """Parses each file exactly once, from a stream of the `log_files` table or from folders via `load_news`.

    A batch's parsed rows, quarantined lines and file statuses are written in one commit to keep them consistent.
    They are partitioned by load date, and a newer version of a file replaces the previous version's records.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key = ["file_id", "loaded_on"]
        self._entries = self._table(
            "ledger",
            f"{INGEST_RESULT_SCHEMA}, loaded_on date",
            key,
            ["kind"],
            day="loaded_on",
        )
        self._arrivals = self._table("arrivals", _ARRIVALS_SCHEMA, key, day="loaded_on")
        self._versions = self._table("versions", _FILE_VERSIONS_SCHEMA, ["file_id"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        null_long = F.lit(None).cast("long")
        self._load(
            batch,
            stage(
                batch.select(
                    "file_id", null_long.alias("modified_us"), null_long.alias("size")
                )
            ),
            batch_id,
        )

    def load_news(self, root: str, files_per_load: int = FILES_PER_LOAD) -> int:
        """Load files added or modified in the vessel folders since the last call, and return their count.

        Files are listed and read exactly as in the batch load. Changes are detected by path, size and
        modification time. A backlog is committed in chunks, so only the failed chunk is reprocessed on retry.
        """
        resolved_root = resolve_root(self.spark, root, out=self.folder)
        with staging_scope(self.spark):
            listed = list_files(self.spark, resolved_root).withColumn(
                "file_id", file_id()
            )
            loaded = self._versions.read()
            same_version = [
                listed[name].eqNullSafe(loaded[name])
                for name in ("file_id", "modified_us", "size")
            ]
            pending = stage(listed.join(loaded, same_version, "left_anti"))
            num_files = pending.count()
            num_chunks = -(-num_files // files_per_load)
            for chunk_id in range(num_chunks):
                chunk, commit_id = (
                    pending.where(F.pmod("file_id", F.lit(num_chunks)) == chunk_id),
                    self._versions.next_commit(),
                )
                self._load(read_files(chunk, resolved_root), chunk, commit_id)
                self.tidy()
        return num_files

    def ledger(self) -> IngestResult:
        """Return all parsed rows, quarantined lines and file statuses recorded so far."""
        return IngestResult(self._entries.read())

    def result(self) -> DataFrame:
        """Return the file count, row count and timestamp range per vessel and day."""
        return (
            self._arrivals.read()
            .groupBy("vessel_id", "log_date")
            .agg(
                F.count_distinct("source_file").alias("files"),
                F.sum("row_count").alias("row_count"),
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
            )
        )

    def _load(self, files: DataFrame, versions: DataFrame, commit_id: int) -> None:
        """Parse and commit files. Versions are saved last, so an interrupted load reruns with the same commit ID."""
        load_metadata = {"loaded_on": F.lit(date.today())}
        outdated = self._versions.read(commit_id).join(versions, "file_id", "left_semi")
        entries = self._entries.append(
            parse_files(files).withColumns(load_metadata), commit_id, delete=outdated
        )
        log_skipped_files(IngestResult(entries).files)
        file_stats = (
            entries.where(F.col("kind") == "rows")
            .groupBy(
                "file_id",
                "vessel_id",
                to_date("ts").alias("log_date"),
                F.col("file_path").alias("source_file"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        self._arrivals.append(
            file_stats.withColumns(load_metadata), commit_id, delete=outdated
        )
        self._versions.upsert(versions.withColumns(load_metadata), commit_id)
