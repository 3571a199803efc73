"""Parse log files in a single pass into file statuses, typed rows and quarantined lines."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions import csv_text
from wattwake.functions.numbers import holds
from wattwake.functions.readings import (
    CODE_TO_COLUMN,
    LOG_HEADER,
    READING_COLUMNS,
    READINGS_SCHEMA,
)
from wattwake.plans.ingest.validation import (
    FILE_REPORT_COLUMNS,
    lines_before,
    with_status,
)

LINES_PER_CHUNK = 2000
LONG_FILE_BYTES = 1024 * 1024
INGEST_RESULT_SCHEMA = (
    "file_id bigint, vessel_id bigint, file_path string, status string, missing_columns string, "
    f"line_no bigint, ts timestamp_ntz, {READINGS_SCHEMA}, reason string, raw_line string, kind string"
)


def split_files(files_df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Return one row per non-empty line: `line_no`, `line`, any `shape_fault`, and the required fields as strings.

    Fields are resolved by header name, so column order and extra columns do not matter. Line 1 represents
    the file itself and is the only row emitted when its `status` is not "ok". Small files are parsed without
    a shuffle; large files are first split into chunks and repartitioned across tasks.
    """
    # The log folder reader already divides large files into splits, each read by a separate task.
    is_large = holds(F.octet_length("content") > LONG_FILE_BYTES) & F.lit(
        "lines_before" not in files_df.columns
    )
    small_df = _file_lines(files_df.where(~is_large), required).withColumn(
        "start", F.lit(1)
    )
    chunks = F.transform(
        F.sequence(F.lit(1), F.size("text"), F.lit(LINES_PER_CHUNK)),
        lambda start: F.struct(
            start.alias("start"), F.slice("text", start, LINES_PER_CHUNK).alias("chunk")
        ),
    )
    large_df = (
        _file_lines(files_df.where(is_large), required)
        .select("*", F.inline(chunks))
        .drop("text")
    )
    chunks_df = small_df.withColumnRenamed("text", "chunk").unionByName(
        large_df.repartition("file_id", "start")
    )
    line_no_in_split = F.col("start") + F.col("offset")
    lines_df = (
        chunks_df.select("*", F.posexplode("chunk").alias("offset", "line"))
        .where(
            F.when(line_no_in_split == 1, F.col("lines_before") == 0).otherwise(
                F.col("line") != ""
            )
        )
        .withColumn("fields", csv_text.fields(F.col("line")))
    )
    format_error = F.when(
        csv_text.has_unclosed_quote(F.col("line")), "unclosed_quote"
    ).when(F.size("fields") > F.col("width"), "surplus_fields")
    return lines_df.select(
        *FILE_REPORT_COLUMNS,
        (F.col("lines_before") + line_no_in_split).alias("line_no"),
        "line",
        format_error.alias("shape_fault"),
        *[
            F.trim(F.get("fields", F.col("places")[index])).alias(name)
            for index, name in enumerate(required)
        ],
    )


def _file_lines(files_df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Return each file's status, required field indices (`places`), column count (`width`) and lines (`text`)."""
    loadable_text = F.when(F.col("status") == "ok", F.col("content")).otherwise("")
    return with_status(files_df, required).select(
        *FILE_REPORT_COLUMNS,
        F.array(
            *[F.array_position("names", name).cast("int") - 1 for name in required]
        ).alias("places"),
        F.size("names").alias("width"),
        lines_before(files_df).alias("lines_before"),
        csv_text.lines(loadable_text).alias("text"),
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse files into `IngestResult` entries: one per file and one per non-empty data line, tagged by `kind`."""
    typed_df = split_files(files_df, LOG_HEADER).select(
        *FILE_REPORT_COLUMNS,
        "line_no",
        "line",
        F.struct(*LOG_HEADER).alias("text"),
        csv_text.to_timestamp(F.col("timestamp")).alias("ts"),
        *[
            csv_text.to_number(F.col(code)).alias(name)
            for code, name in CODE_TO_COLUMN.items()
        ],
        "shape_fault",
    )

    def is_unparsable(code: str, name: str) -> Column:
        return F.col(name).isNull() & csv_text.is_present(F.col("text")[code])

    parse_error = F.when(is_unparsable("timestamp", "ts"), "bad_timestamp").when(
        reduce(
            or_, [is_unparsable(code, name) for code, name in CODE_TO_COLUMN.items()]
        ),
        "bad_number",
    )
    is_data_line = F.col("line_no") > 1
    validated_df = typed_df.withColumn(
        "reason", F.when(is_data_line, F.coalesce("shape_fault", parse_error))
    )
    is_invalid = F.col("reason").isNotNull()
    return validated_df.select(
        *FILE_REPORT_COLUMNS,
        "line_no",
        "ts",
        *READING_COLUMNS,
        "reason",
        F.when(is_invalid, F.col("line")).alias("raw_line"),
        F.when(is_invalid, "quarantine")
        .when(is_data_line, "rows")
        .otherwise("files")
        .alias("kind"),
    )


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting files. When stored partitioned by `kind`, each view is a separate Parquet table."""

    entries: DataFrame

    @property
    def files(self) -> DataFrame:
        """Every file with its status."""
        return self.entries.where(F.col("kind") == "files").select(*FILE_REPORT_COLUMNS)

    @property
    def rows(self) -> DataFrame:
        """The valid rows, in the `sensor_log` table schema."""
        valid_df = self.entries.where(F.col("kind") == "rows")
        return valid_df.select(
            "vessel_id",
            F.col("file_path").alias("source_file"),
            "line_no",
            "ts",
            *READING_COLUMNS,
        )

    @property
    def load_counts(self) -> DataFrame:
        """Per-file status, loaded and quarantined line counts, and the time range of the loaded rows."""
        is_loaded = F.col("kind") == "rows"
        return self.entries.groupBy("file_id", "vessel_id", "file_path", "status").agg(
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count("reason").alias("bad_lines"),
            F.min(F.when(is_loaded, F.col("ts"))).alias("first_ts"),
            F.max(F.when(is_loaded, F.col("ts"))).alias("last_ts"),
        )

    @property
    def quarantine(self) -> DataFrame:
        """The raw quarantined lines, with their source location and rejection reason."""
        invalid_df = self.entries.where(F.col("kind") == "quarantine")
        return invalid_df.select(
            "file_id", "line_no", "vessel_id", "file_path", "reason", "raw_line"
        )
