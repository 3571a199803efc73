"""Base class and helpers for streaming jobs: checkpoints, state tables and exactly-once micro-batches.

Vessels upload only when they have connectivity, so rows may arrive months late, and their clocks are not
synchronized. A watermark would drop such rows, so jobs with low key cardinality use Spark's state store
without one. Jobs whose key space grows over time keep their state in date-partitioned tables, and each
batch reads and compacts only the affected dates.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattwake.sources.commit_table import COMPACTION_INTERVAL, CommitTable
from wattwake.sources.storage import stage, staging_scope


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in `folder`. A new instance on the same folder resumes it.

    Each batch reads the table snapshots preceding its batch id and commits under that id, so replaying
    a batch after a restart is idempotent.
    """

    output_mode = "append"
    compact_every = COMPACTION_INTERVAL

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: list[CommitTable] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations: filters, projections and stateful aggregations."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or an available-now trigger if `every_seconds` is None."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        if every_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{round(every_seconds * 1000)} milliseconds"
        ).start()

    def stop(self, query: StreamingQuery) -> None:
        """Stop the query gracefully."""
        query.stop()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        query = self.start(stream_df)
        query.awaitTermination()
        self.stop(query)
        return self.result()

    def compact(self) -> None:
        """Compact each table's pending commits. Call only between batches or after a graceful stop."""
        for table in self._tables:
            table.compact()

    def tidy(self) -> None:
        """Clean up and compact tables that have at least `compact_every` pending commits.

        Cleanup lags by one compaction cycle, so the current batch can still be replayed and readers can finish.
        """
        for table in self._tables:
            if table.pending_commits() >= self.compact_every:
                table.clean_up(before=table.next_commit() - 1)
                table.compact()

    def _table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        day: str | None = None,
    ) -> CommitTable:
        table = CommitTable(
            self.spark, f"{self.folder}/{name}", schema, key, partition_by, day
        )
        self._tables.append(table)
        return table

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(self.spark):
            self.write_batch(batch_df, batch_id)
        self.tidy()


def with_history(
    table: CommitTable, batch_df: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the batch and the table's rows for the same dates, from the snapshot preceding `batch_id`."""
    batch_df = stage(batch_df) if batch_id else batch_df
    return batch_df, table.read(batch_id, days=batch_df)


def append_deduplicated(
    table: CommitTable, batch_df: DataFrame, dedup_keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Deduplicate rows within the batch and against earlier batches, then append and return the new rows."""
    batch_df, existing_df = with_history(table, batch_df.distinct(), batch_id)
    return table.append(
        batch_df.join(existing_df, list(dedup_keys), "left_anti"), batch_id
    )


def upsert_aggregates(
    table: CommitTable, partials_df: DataFrame, batch_id: int, **merge_exprs: Column
) -> DataFrame:
    """Merge a batch's partial aggregates into the stored aggregates by key, and return the upserted rows."""
    partials_df, existing_df = with_history(table, partials_df, batch_id)
    combined_df = partials_df.unionByName(
        existing_df.join(partials_df, table.key, "left_semi")
    )
    merged_df = combined_df.groupBy(*table.key).agg(
        *[expr.alias(name) for name, expr in merge_exprs.items()]
    )
    return table.upsert(merged_df, batch_id)
