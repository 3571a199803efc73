"""Write text files with custom names in parallel.

Spark's built-in writers name their files `part-*`. Log folders and reports need fixed names, so tasks
write them through Arrow's file system API.
"""

import io
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.sources import storage

_BUFFER_BYTES = 256 * 1024


def open_root(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `storage.qualify_path`."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def write_text_files(
    chunks_df: DataFrame, root: str, order_by: Sequence[str] = (), header: str = ""
) -> DataFrame:
    """Write one file per `path` under `root`: the header, then its rows' `text` sorted by `order_by`.

    If a file's first row sets `keep_below`, existing lines that sort before that value are preserved ahead
    of the new text. The existing lines must be sorted. Return the written paths.

    Tasks stream the text and never hold a whole file in memory. Each file is written under a temporary name
    and then renamed, so readers never see partial output, and task retries and reruns are idempotent.
    """
    storage.warn_if_local(chunks_df.sparkSession, root)
    storage.make_folder(chunks_df.sparkSession, root)
    uri = storage.qualify_path(chunks_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_root(uri)
        written_paths = []
        for path, blocks in groupby(_iter_text_blocks(batches), key=attrgetter("path")):
            _write_file(file_system, f"{base_path}/{path}", header.encode(), blocks)
            written_paths.append(path)
        yield pa.record_batch({"path": pa.array(written_paths, pa.string())})

    if "keep_below" not in chunks_df.columns:
        chunks_df = chunks_df.withColumn("keep_below", F.lit(None).cast("string"))
    sorted_df = (
        chunks_df.repartition("path")
        .sortWithinPartitions("path", *order_by)
        .select(*_TextBlock._fields)
    )
    return storage.reliable_checkpoint(
        sorted_df.mapInArrow(write_partition, "path string")
    )


def concat_text_files(
    parts_df: DataFrame, parts_root: str, root: str, header: str = ""
) -> None:
    """Concatenate the header and the part files `<parts_root>/<path>/<number>` into `<root>/<path>`."""
    spark = parts_df.sparkSession
    source_uri = storage.qualify_path(spark, parts_root)
    target_uri = storage.qualify_path(spark, root)

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_base), (target_fs, target_base) = open_root(
            source_uri
        ), open_root(target_uri)
        for batch in batches:
            for file in batch.to_pylist():
                with _atomic_writer(
                    target_fs, f"{target_base}/{file['path']}"
                ) as stream:
                    stream.write(header.encode())
                    for part_number in file["numbers"]:
                        with source_fs.open_input_stream(
                            f"{source_base}/{file['path']}/{part_number}"
                        ) as part_stream:
                            shutil.copyfileobj(part_stream, stream, _BUFFER_BYTES)
            yield batch.select(["path"])

    part_numbers = F.sort_array(
        F.collect_list(F.substring_index("path", "/", -1).cast("long"))
    ).alias("numbers")
    files_df = parts_df.groupBy(
        F.regexp_replace("path", r"/[0-9]+\z", "").alias("path")
    ).agg(part_numbers)
    storage.reliable_checkpoint(
        files_df.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(
            concat_parts, "path string"
        )
    )


def with_exists_flag(files_df: DataFrame, root: str) -> DataFrame:
    """Add an `exists` column indicating whether `path` is a file under `root` when the row is evaluated."""
    uri = storage.qualify_path(files_df.sparkSession, root)

    @F.arrow_udf("boolean")
    def file_exists(paths: pa.Array) -> pa.Array:
        file_system, base_path = open_root(uri)
        entries = file_system.get_file_info(
            [f"{base_path}/{path}" for path in paths.to_pylist()]
        )
        return pa.array([entry.is_file for entry in entries], pa.bool_())

    return files_df.withColumn("exists", file_exists.asNondeterministic()("path"))


def remove_own_files(files_df: DataFrame, root: str) -> DataFrame:
    """Delete files the caller wrote under `root` in this run, and return their `path` column."""
    uri = storage.qualify_path(files_df.sparkSession, root)

    def delete_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_root(uri)
        for batch in batches:
            for entry in file_system.get_file_info(
                [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
            ):
                # A previous task attempt may have already deleted the file.
                if entry.is_file:
                    file_system.delete_file(entry.path)
            yield batch

    return storage.reliable_checkpoint(
        files_df.select("path").mapInArrow(delete_files, "path string")
    )


class _TextBlock(NamedTuple):
    path: str
    keep_below: str | None
    text: pa.Buffer


def _iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TextBlock]:
    """Yield one concatenated text block per run of consecutive rows with the same path in each batch."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        offsets = [0, *path_runs.run_ends.to_pylist()]
        texts_by_run = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), batch["text"]
        )
        concatenated = pc.binary_join(texts_by_run, pa.scalar("", batch["text"].type))
        for run_start, path, text in zip(
            offsets[:-1], path_runs.values.to_pylist(), concatenated, strict=True
        ):
            yield _TextBlock(
                path, batch["keep_below"][run_start].as_py(), text.as_buffer()
            )


@contextmanager
def _atomic_writer(
    file_system: fs.FileSystem, target_path: str
) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that replaces `target_path` on success."""
    folder = posixpath.dirname(target_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, target_path)


def _write_file(
    file_system: fs.FileSystem,
    target_path: str,
    header: bytes,
    blocks: Iterator[_TextBlock],
) -> None:
    first_block = next(blocks)
    with _atomic_writer(file_system, target_path) as stream:
        stream.write(header)
        if first_block.keep_below and file_system.get_file_info(target_path).is_file:
            with io.BufferedReader(
                file_system.open_input_stream(target_path)
            ) as existing_file:
                existing_file.read(len(header))
                _copy_lines_below(
                    existing_file, stream, first_block.keep_below.encode()
                )
        for block in chain([first_block], blocks):
            stream.write(block.text)


def _copy_lines_below(
    source: io.BufferedReader, target: pa.NativeFile, upper_bound: bytes
) -> None:
    """Copy sorted lines below `upper_bound` in blocks. Only the block that reaches the bound is split into lines."""
    while block := source.read(_BUFFER_BYTES) + source.readline():
        if block[block.rfind(b"\n", 0, -1) + 1 :] >= upper_bound:
            target.writelines(
                takewhile(
                    lambda line: line < upper_bound, block.splitlines(keepends=True)
                )
            )
            return
        target.write(block)
