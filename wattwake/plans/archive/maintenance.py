"""Snapshot archive maintenance: upload merging, deduplication and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwake.functions.clock import to_date
from wattwake.functions.numbers import holds
from wattwake.functions.readings import READING_COLUMNS, ROW_KEY, finite_readings
from wattwake.operators.limits import broadcast_if_small
from wattwake.operators.track import daily_tracks
from wattwake.plans.ingest.parsing import IngestResult
from wattwake.settings import RETENTION_DAYS
from wattwake.sources.commit_table import COMMIT, COMPACTION_INTERVAL, CommitTable
from wattwake.sources.storage import stage
from wattwake.sources.tables import SCHEMAS

FILE_KEY = ["vessel_id", "source_file"]
_FILE_DAY_KEY = [*FILE_KEY, "log_date"]


class Archive:
    """Snapshots stored at `path`, partitioned by `log_date`. Empty until the first write.

    A small index records every day on which each file has had rows. It is written before the data, so it may
    list extra days but never misses one, and a late upload touches only the partitions for its own days.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['sensor_log']}, log_date date"
        self.table = CommitTable(
            spark, f"{path}/rows", schema, _FILE_DAY_KEY, day="log_date"
        )
        self._index = CommitTable(
            spark,
            f"{path}/file_days",
            "vessel_id bigint, source_file string, log_date date",
        )

    def read(self, days: DataFrame | None = None) -> DataFrame:
        """Read the snapshots, optionally limited to the `log_date` values in `days`."""
        return self.table.read(days=days).drop("log_date")

    def days_of(self, files: DataFrame) -> DataFrame:
        """Look up every `log_date` on which each of the given files may have rows."""
        return self._index.read().join(files, FILE_KEY, "left_semi").distinct()

    def add(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Append rows and delete the existing rows of the files in `replacing`, in one atomic commit."""
        dated_df = df.withColumn("log_date", to_date("ts"))
        delete_keys = None if replacing is None else self.days_of(replacing)
        self._index.append(dated_df.select(*_FILE_DAY_KEY).distinct())
        if self.table.next_commit():
            self.table.append(dated_df, delete=delete_keys)
        else:
            self.table.replace(dated_df)

    def compact(self, min_commits: int = COMPACTION_INTERVAL) -> None:
        """Compact pending commits into the affected partitions once there are at least `min_commits`."""
        for table in (self._index, self.table):
            if table.pending_commits() >= min_commits:
                table.compact()


def loaded_file_keys(uploads: IngestResult) -> DataFrame:
    """Return the archive keys of successfully loaded uploads, including files with no rows."""
    loaded = uploads.files.where(F.col("status") == "ok")
    return loaded.select("vessel_id", F.col("file_path").alias("source_file"))


def merge_uploads(archive: Archive, uploads: IngestResult) -> DataFrame:
    """Upsert the loaded files, replacing earlier versions, in one atomic commit that writes only the uploads.

    Returns the merged archive with each row's `origin`: 'kept', 'replaced' or 'added'.
    """
    archive.compact()
    files = loaded_file_keys(uploads)
    commit = archive.table.next_commit()
    existing = (
        archive.read(archive.days_of(files))
        .select(*FILE_KEY, F.lit("replaced").alias("origin"))
        .distinct()
    )
    archive.add(uploads.rows.withColumns(finite_readings()), replacing=files)
    merged = archive.table.read(with_commit=True)
    uploaded = (
        merged.where(F.col(COMMIT) == commit)
        .join(existing, FILE_KEY, "left")
        .fillna({"origin": "added"})
    )
    unchanged = merged.where(F.col(COMMIT) < commit).withColumn("origin", F.lit("kept"))
    return unchanged.unionByName(uploaded).drop(COMMIT, "log_date")


def deduplicate(log: DataFrame) -> DataFrame:
    """Deduplicate snapshots, keeping the first occurrence and recording the occurrence count in `copies`.

    `ts_conflict` flags snapshots that share a timestamp but have different readings. Rows with a null
    timestamp are never treated as duplicates. Partial aggregation collapses duplicates before the first shuffle.
    """
    position = F.struct("source_file", "line_no")
    null_ts_key = F.when(F.col("ts").isNull(), position).alias("undated_place")
    deduped = (
        log.withColumns(finite_readings())
        .groupBy("vessel_id", "ts", *READING_COLUMNS, null_ts_key)
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
        .select("vessel_id", "first.*", "ts", *READING_COLUMNS, "copies")
    )
    with_adjacent = (
        daily_tracks(deduped, sized_by=log)
        .previous(before=F.struct("ts"))
        .following(after=F.struct("ts"))
    )
    has_conflict = holds(
        (F.col("ts") == F.col("before.ts")) | (F.col("ts") == F.col("after.ts"))
    )
    return with_adjacent.rows().select(
        *ROW_KEY, "ts", *READING_COLUMNS, "copies", has_conflict.alias("ts_conflict")
    )


def plan_retention(log: DataFrame, days_to_keep: int = RETENTION_DAYS) -> DataFrame:
    """Return each vessel's days with their age relative to its latest day and an `action` of 'expire' or 'keep'."""
    daily_counts = log.groupBy("vessel_id", to_date("ts").alias("log_date")).agg(
        F.count("*").alias("row_count")
    )
    age = F.datediff(
        F.max("log_date").over(Window.partitionBy("vessel_id")), "log_date"
    )
    return daily_counts.withColumn("age_days", age).withColumn(
        "action", F.when(F.col("age_days") > days_to_keep, "expire").otherwise("keep")
    )


def apply_retention(archive: Archive, days_to_keep: int = RETENTION_DAYS) -> DataFrame:
    """Delete expired days from the archive and return the `plan_retention` result that was applied.

    Only partitions with expired rows or pending commits are rewritten. Call `archive.table.clean_up()`
    afterwards to reclaim the space used by the replaced partitions.
    """
    plan = stage(plan_retention(archive.read(), days_to_keep))
    expired = plan.where(F.col("action") == "expire")
    join_keys = ["vessel_id", "log_date"]
    if not expired.isEmpty():
        archive.table.rewrite(
            expired,
            lambda df: df.join(broadcast_if_small(expired), join_keys, "left_anti"),
        )
    return plan
