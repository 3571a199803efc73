"""Hadoop file system helpers and scratch storage in the shared checkpoint folder."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Matches part files, markers, checksums and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_)|\w+=")
_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")
_warned_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves identically on every machine."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a file exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a folder exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid a JVM round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(
        f",{listing}".split(
            f",{file_system.makeQualified(hadoop_path).toString().rstrip('/')}/"
        )[1:]
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values of the `<column>=<value>` subfolders."""
    return [
        name.removeprefix(f"{column}=")
        for name in entries(spark, folder)
        if name.startswith(f"{column}=")
    ]


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate input size from plan statistics without running a job. Unknown sizes default to a very large value."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def result_folder(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the result path `<output_dir>/<name>` after checking that it is safe to overwrite.

    Jobs overwrite only their named subfolder, never the output folder itself. Raise `FileExistsError`
    if that subfolder contains anything other than Spark output.
    """
    path = f"{output_dir}/{name}"
    unexpected_entries = [
        entry
        for entry in entries(spark, path)
        if not _SPARK_OUTPUT_PATTERN.match(entry)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]!r}, which is not part of an earlier result"
        )
    return path


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured in `spark.checkpoint.dir`, which survives executor loss.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if _is_cluster(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="wattwake-")
        file_system, hadoop_path = _resolve(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    warn_if_local(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def warn_if_local(spark: SparkSession, folder: str) -> None:
    """Warn once per folder if a cluster job is about to write to the local file system."""
    if (
        _is_cluster(spark)
        and folder not in _warned_folders
        and qualify_path(spark, folder).startswith("file:")
    ):
        _warned_folders.add(folder)
        logger.warning(
            "%s is a local path; it must be one shared mount on every machine", folder
        )


def _is_cluster(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] != "local"


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return f"{shared_folder(spark)}/wattwake/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when the application or enclosing `staging_scope` exits."""
    path = unique_folder_path(spark, "stage")
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _staged_in_scope.get([]).append(path)
    return path


def stage(df: DataFrame, partition_by: Sequence[str] = (), **options: str) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse, in a folder from `create_scratch_folder`.

    The staged table truncates the lineage, survives executor loss, and supports column pruning.
    `options` are passed to the Parquet writer.
    """
    path = create_scratch_folder(df.sparkSession)
    df.write.mode("append").options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_in_parts(
    spark: SparkSession,
    part_builders: Sequence[Callable[[], DataFrame]],
    **options: str,
) -> DataFrame:
    """Stage the union of one or more parts sequentially, for parts with far more intermediate data than output.

    Shuffle files are cleaned up after each query, and a part's scratch folders are deleted once it is written.
    """
    path = create_scratch_folder(spark)
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES_SETTING)
    spark.conf.set(_RELEASE_SHUFFLES_SETTING, "true")
    try:
        for build_part in part_builders:
            with staging_scope(spark):
                df = build_part()
                df.write.mode("append").options(**options).parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so they do not accumulate in long-running jobs."""
    scratch_folders: list[str] = []
    token = _staged_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in scratch_folders:
            remove_own_folder(spark, folder)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder the caller created in this run. Never pass an externally supplied folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage. Cheaper than `stage` for small results, such as iteration state."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
