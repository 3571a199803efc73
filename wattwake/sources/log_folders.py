"""Read log folders laid out as `<root>/<vessel id>/<file>` into a DataFrame of files.

The result has the columns of the `log_files` table, so jobs accept either source. Unlike Spark's file sources,
this reader retains everything validation must report: empty files, unreadable files (null content), names
starting with an underscore, empty folders (empty `file_path`), and root entries that are not vessel folders
(null `vessel_id`). All listing and reading runs on executors, so no single machine holds the full listing.
"""

import io
import re
from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattwake.functions.clock import EPOCH, timestamp_literal, add_micros
from wattwake.operators.limits import task_count
from wattwake.sources import storage
from wattwake.sources.text_files import open_root

CHUNK_BYTES = 16 * 1024 * 1024
# Default export folder of the flagged analysis. It is not a vessel folder, but should not be reported.
EXPORT_FOLDER = "processed_data"
_VESSEL_FOLDER_PATTERN = re.compile(r"0|-?[1-9][0-9]*")
_LISTING_SCHEMA = pa.schema(
    {
        "vessel_id": pa.int64(),
        "file_path": pa.string(),
        "modified_us": pa.int64(),
        "size": pa.int64(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    [
        *_LISTING_SCHEMA,
        ("start", pa.int64()),
        ("lines_before", pa.int64()),
        ("content", pa.binary()),
    ]
)


class LogRoot(NamedTuple):
    """A serializable reference to a root of vessel folders, or to the folder of `only_vessel`."""

    uri: str
    only_vessel: int | None
    own_names: Collection[str]

    def folder(self, base_path: str, vessel_id: int | None) -> str:
        """Return a vessel's folder, given the root's path within its file system."""
        return f"{base_path}/{vessel_id}" if self.only_vessel is None else base_path


def read_log_folders(
    spark: SparkSession,
    root: str,
    vessel_id: int | None = None,
    piece_bytes: int = CHUNK_BYTES,
    out: str | None = None,
) -> DataFrame:
    """Read all vessel folders under `root` or, if `vessel_id` is given, read `root` as that vessel's folder.

    Only CSV files directly in a vessel folder are opened. Files larger than `piece_bytes` are read in parallel
    chunks, one row per chunk. Each chunk repeats the header, and `lines_before` counts the lines between the
    header and the chunk. `out` is the job's output folder, which is not reported if it is inside the root.
    """
    log_root = resolve_root(spark, root, vessel_id, out)
    return read_files(list_files(spark, log_root), log_root, piece_bytes)


def file_id() -> Column:
    """Derive a file id by hashing `vessel_id` and `file_path`."""
    return F.xxhash64("vessel_id", "file_path")


def resolve_root(
    spark: SparkSession, root: str, vessel_id: int | None = None, out: str | None = None
) -> LogRoot:
    """Build the `LogRoot` for `list_files` and `read_files`. The folder must exist."""
    if not storage.is_folder(spark, root):
        raise FileNotFoundError(f"the log folder {root} does not exist")
    uri = storage.qualify_path(spark, root)
    relative_out = storage.qualify_path(spark, out or root).partition(f"{uri}/")[2]
    return LogRoot(uri, vessel_id, {EXPORT_FOLDER, relative_out.partition("/")[0]})


def list_files(spark: SparkSession, root: LogRoot) -> DataFrame:
    """List every file with its `vessel_id`, `file_path`, `modified_us` and `size`.

    Listing of the root, the vessel folders and their subfolders is distributed across tasks. A folder that
    has not been listed yet is represented by a row whose path ends in a slash.
    """

    def expand_folders(folders_df: DataFrame) -> DataFrame:
        repartitioned_df = folders_df.repartition(
            task_count(spark), "vessel_id", "file_path"
        )
        return storage.reliable_checkpoint(
            repartitioned_df.mapInArrow(
                partial(_list_folders, root), from_arrow_schema(_LISTING_SCHEMA)
            )
        )

    entries_df = expand_folders(
        spark.range(1, numPartitions=1).mapInArrow(
            partial(_list_root, root), from_arrow_schema(_LISTING_SCHEMA)
        )
    )
    is_folder = F.col("file_path").endswith("/")
    subfolders_df = entries_df.where(is_folder)
    return (
        entries_df
        if subfolders_df.isEmpty()
        else entries_df.where(~is_folder).unionByName(expand_folders(subfolders_df))
    )


def read_files(
    listing_df: DataFrame, root: LogRoot, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the listed files in chunks, with `modified_at` in UTC."""
    file_key = ("vessel_id", "file_path")
    zero = F.lit(0).cast("long")
    is_log = F.col("file_path").rlike(r"\A[^/]*\.csv\z")
    needs_split = is_log & (F.col("size") > piece_bytes)

    def load_chunks(chunks_df: DataFrame) -> DataFrame:
        repartitioned_df = chunks_df.withColumn("is_log", is_log).repartition(
            task_count(listing_df.sparkSession), *file_key, "start"
        )
        return repartitioned_df.mapInArrow(
            partial(_read_chunks, root, piece_bytes), from_arrow_schema(_CHUNK_SCHEMA)
        )

    files_df = listing_df.select(*_LISTING_SCHEMA.names).withColumns(
        {"start": zero, "lines_before": zero}
    )
    if not files_df.where(needs_split).isEmpty():
        # A chunk's line offset depends on the line counts of earlier chunks, which requires an extra pass.
        byte_offsets = F.explode(
            F.sequence(zero, F.col("size") - 1, F.lit(piece_bytes))
        )
        line_count = (
            F.length("content")
            - F.octet_length(F.replace(F.col("content").cast("string"), F.lit("\n")))
            - 1
        )
        line_counts_df = load_chunks(
            files_df.where(needs_split).withColumn("start", byte_offsets)
        ).withColumn("lines", line_count)
        line_offset = F.sum("lines").over(
            Window.partitionBy(*file_key).orderBy("start")
        ) - F.col("lines")
        offsets_df = storage.reliable_checkpoint(
            line_counts_df.withColumn("lines_before", line_offset).select(
                *files_df.columns
            )
        )
        files_df = files_df.where(~needs_split).unionByName(offsets_df)
    return load_chunks(files_df).select(
        file_id().alias("file_id"),
        *file_key,
        add_micros(timestamp_literal(EPOCH), F.col("modified_us")).alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        "lines_before",
    )


def _list_root(root: LogRoot, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, base_path = open_root(root.uri)
    rows = (
        []
        if root.only_vessel is None
        else [{"vessel_id": root.only_vessel, "file_path": "/"}]
    )
    for entry in [] if rows else file_system.get_file_info(fs.FileSelector(base_path)):
        name = entry.base_name
        if (
            entry.type == fs.FileType.Directory
            and _VESSEL_FOLDER_PATTERN.fullmatch(name)
            and -(2**63) <= int(name) < 2**63
        ):
            rows.append({"vessel_id": int(name), "file_path": "/"})
        elif name not in root.own_names:
            rows.append({"file_path": f"../{name}"})
    yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def _list_folders(
    root: LogRoot, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each vessel folder into its direct entries, and each subfolder recursively into its files."""
    file_system, base_path = open_root(root.uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        entries, folder, is_vessel_folder = (
            [row],
            root.folder(base_path, row["vessel_id"]),
            row["file_path"] == "/",
        )
        if row["file_path"].endswith("/"):
            selector = fs.FileSelector(
                f"{folder}/{row['file_path']}".rstrip("/"),
                recursive=not is_vessel_folder,
            )
            entries = [
                row | _file_metadata(entry, folder)
                for entry in file_system.get_file_info(selector)
            ]
            entries = [
                entry
                for entry in entries
                if is_vessel_folder or not entry["file_path"].endswith("/")
            ]
        yield pa.RecordBatch.from_pylist(
            entries or [row | {"file_path": row["file_path"][:-1], "size": 0}],
            _LISTING_SCHEMA,
        )


def _read_chunks(
    root: LogRoot, piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = open_root(root.uri)
    buffer, buffered_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        path = f"{root.folder(base_path, chunk['vessel_id'])}/{chunk['file_path']}"
        content = (
            _read_chunk(file_system, path, chunk["start"], piece_bytes)
            if chunk["is_log"]
            else None
        )
        if content is not None or chunk["start"] == 0:
            buffer.append(chunk | {"content": content})
            buffered_bytes += len(content or path)
        if buffered_bytes >= piece_bytes:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def _file_metadata(entry: fs.FileInfo, folder: str) -> dict:
    path = entry.path.removeprefix(f"{folder}/")
    if entry.type == fs.FileType.Directory:
        return {"file_path": f"{path}/", "size": 0}
    return {
        "file_path": path,
        "modified_us": entry.mtime_ns and entry.mtime_ns // 1000,
        "size": entry.size or 0,
    }


def _read_chunk(
    file_system: fs.FileSystem, path: str, start: int, length: int
) -> bytes | None:
    """Read the header and the lines that start within a byte range, measured from the end of the header.

    Return None if the file cannot be opened, or if no line starts in a chunk other than the first. Later I/O
    errors propagate so that Spark retries the task instead of treating a partially read file as complete.
    """
    try:
        stream = io.BufferedReader(file_system.open_input_file(path))
        header = stream.readline()
    except OSError:
        if start:
            raise
        return None
    with stream:
        if start:
            stream.seek(min(len(header) + start - 1, stream.raw.size()))
            stream.readline()
        remaining_bytes = len(header) + start + length - stream.tell()
        body = (
            stream.read(remaining_bytes - 1) + stream.readline()
            if remaining_bytes > 0
            else b""
        )
    return header + body if body or not start else None
