"""Merge-on-read Parquet tables with atomic appends and upserts.

Each write creates a numbered folder, `commit=<n>`, that becomes visible once Spark writes its `_SUCCESS`
marker. Interrupted writes are therefore ignored, and retries with the same commit id are idempotent;
streaming jobs use their batch id. Reads drop rows whose key was upserted or deleted by a later commit.

A table that grows over time specifies a `day` column, which partitions each commit into multi-day periods.
Date-filtered reads scan only the matching periods, and rewrites replace only the affected periods.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwake.sources import storage
from wattwake.sources.tables import empty_table

COMMIT = "commit"
# Jobs compact a table when it has this many pending commits.
COMPACTION_INTERVAL = 20
PERIOD_DAYS_SETTING = "spark.wattwake.partitionDays"
_ACTION = "_action"
_ADD, _PUT, _DELETE = "add", "put", "delete"
# A full commit supersedes all earlier deltas, and earlier full commits for the periods it contains.
_FULL, _DELTA = "full", "delta"
_PERIOD, _UNDATED = "period", "undated"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _CommitPartition(NamedTuple):
    """A partition of a commit. `period` is `<start epoch day>_<days>`, or empty if the table has no `day` column."""

    extent: str
    number: int
    period: str = ""


class CommitTable:
    """A single-writer table at `path`. Rows that share a `key` are replaced together.

    The key must include the `day` column, if there is one. Writes return the written rows read back from
    storage, so downstream steps do not recompute them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        day: str | None = None,
    ) -> None:
        if key and day and day not in key:
            raise ValueError(f"the key of {path} must include its day, {day}")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.day = day
        self._own_parts: set[_CommitPartition] = set()

    def commits(self) -> list[int]:
        """Return the ids of completed commits in ascending order."""
        return sorted({*self._finished(_FULL), *self._finished(_DELTA)})

    def next_commit(self) -> int:
        """Return the id following the last completed commit."""
        full_ids, delta_ids = self._live_commits()
        return max([*full_ids, *delta_ids], default=-1) + 1

    def pending_commits(self) -> int:
        """Return the number of delta commits awaiting compaction."""
        return len(self._live_commits()[1])

    def read(
        self,
        before: int | None = None,
        days: DataFrame | None = None,
        with_commit: bool = False,
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding commit `before`, optionally filtered to the dates in `days`."""
        partitions = self._live(before)
        if days is None or not partitions:
            df = self._resolve(partitions)
        else:
            periods, date_filter = self._locate(days, partitions)
            df = self._resolve(
                [partition for partition in partitions if partition.period in periods]
            ).where(date_filter)
        return (
            df.select(*self.schema.names, COMMIT) if with_commit else df.to(self.schema)
        )

    def append(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        delete: DataFrame | None = None,
    ) -> DataFrame:
        """Append rows after deleting existing rows that match the keys in `delete`."""
        return self._write(_DELTA, commit_id, self._actions(df, _ADD, delete))

    def upsert(
        self,
        df: DataFrame,
        commit_id: int | None = None,
        delete: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert rows by key after deleting existing rows that match the keys in `delete`."""
        return self._write(_DELTA, commit_id, self._actions(df, _PUT, delete))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        return self._replace({partition.period for partition in self._live()}, df, None)

    def rewrite(
        self, days: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact and filter the periods that cover `days` or have pending commits. Other periods are unchanged."""
        partitions = self._live()
        self._fold(partitions, self._locate(days, partitions)[0], filter_fn, None)

    def compact(self) -> None:
        """Merge pending commits into the periods they affect, reusing the last pending commit's id."""
        if pending_ids := self._live_commits()[1]:
            self._fold(self._live(), set(), lambda df: df, pending_ids[-1])

    def obsolete_folders(self) -> list[str]:
        """List folders superseded by later commits. The table's owner may delete them to reclaim space."""
        completed = [
            (extent, commit_id)
            for extent in (_FULL, _DELTA)
            for commit_id in self._finished(extent)
        ]
        active = set(self._live())
        return [
            self._folder(partition)
            for commit in completed
            for partition in self._parts(*commit)
            if partition not in active
        ]

    def clean_up(self, before: int | None = None) -> None:
        """Delete obsolete folders written by this instance. They must no longer be in use by any reader.

        If `before` is given, the snapshot preceding that commit remains readable.
        """
        last_full_id = max(self._finished(_FULL, before=before), default=-1)
        active = set(self._live(before))
        in_use = (
            active
            | {_CommitPartition(extent, commit_id) for extent, commit_id, _ in active}
            | {_CommitPartition(_FULL, last_full_id)}
        )
        for partition in [
            partition
            for partition in self._own_parts
            if partition.number <= last_full_id and partition not in in_use
        ]:
            storage.remove_own_folder(self.spark, self._folder(partition))
            self._own_parts.remove(partition)

    def _folder(self, partition: _CommitPartition) -> str:
        commit_path = (
            f"{self.path}/extent={partition.extent}/{COMMIT}={partition.number}"
        )
        return (
            f"{commit_path}/{_PERIOD}={partition.period}"
            if partition.period
            else commit_path
        )

    def _finished(
        self, extent: str, after: int = -1, before: int | None = None
    ) -> list[int]:
        commit_ids = sorted(
            map(
                int,
                storage.list_partition_values(
                    self.spark, f"{self.path}/extent={extent}", COMMIT
                ),
            )
        )
        ids_in_range = [
            n for n in commit_ids if n > after and (before is None or n < before)
        ]
        return [
            n
            for n in ids_in_range
            if storage.is_file(
                self.spark, f"{self._folder(_CommitPartition(extent, n))}/_SUCCESS"
            )
        ]

    def _live_commits(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the ids of all full commits and of the deltas after the last full commit."""
        full_ids = self._finished(_FULL, before=before)
        return full_ids, self._finished(
            _DELTA, after=max(full_ids, default=-1), before=before
        )

    def _parts(self, extent: str, commit_id: int) -> list[_CommitPartition]:
        commit_root = _CommitPartition(extent, commit_id)
        periods = (
            storage.list_partition_values(
                self.spark, self._folder(commit_root), _PERIOD
            )
            if self.day
            else [""]
        )
        return [commit_root._replace(period=period) for period in periods]

    def _live(self, before: int | None = None) -> list[_CommitPartition]:
        full_ids, delta_ids = self._live_commits(before)
        latest_by_period = {
            partition.period: partition
            for commit_id in full_ids
            for partition in self._parts(_FULL, commit_id)
        }
        return [
            *latest_by_period.values(),
            *[
                partition
                for commit_id in delta_ids
                for partition in self._parts(_DELTA, commit_id)
            ],
        ]

    def _period(self, partitions: Sequence[_CommitPartition]) -> Column:
        """Build the period partition column. An existing table keeps its original period length."""
        existing_lengths = (
            partition.period.partition("_")[2]
            for partition in partitions
            if partition.period != _UNDATED
        )
        period_days = int(
            next(existing_lengths, None)
            or self.spark.conf.get(PERIOD_DAYS_SETTING, "32")
        )
        start_day = F.unix_date(self.day) - F.pmod(
            F.unix_date(self.day), F.lit(period_days)
        )
        return F.coalesce(
            F.concat(start_day.cast("string"), F.lit(f"_{period_days}")),
            F.lit(_UNDATED),
        )

    def _locate(
        self, days: DataFrame, partitions: Sequence[_CommitPartition]
    ) -> tuple[set[str], Column]:
        """Return the stored periods covering `days` and a date predicate that can be pushed down to the scan."""
        stored_periods = {partition.period for partition in partitions}
        requested = (
            days.select(self._period(partitions), F.unix_date(self.day))
            .distinct()
            .collect()
        )
        periods = stored_periods & {period for period, _ in requested}
        date_exprs = [
            f"date_from_unix_date({day})"
            for period, day in requested
            if period in stored_periods and day is not None
        ]
        date_filter = (
            F.expr(f"{self.day} IN ({', '.join(date_exprs)})")
            if date_exprs
            else F.lit(False)
        )
        return periods, (
            date_filter | F.col(self.day).isNull()
            if _UNDATED in periods
            else date_filter
        )

    def _load(self, partitions: Sequence[_CommitPartition]) -> DataFrame:
        read_schema = (
            StructType(list(self.schema.fields))
            .add(_ACTION, "string")
            .add(COMMIT, "long")
        )
        if not partitions:
            return empty_table(self.spark, read_schema)
        reader = self.spark.read.schema(
            read_schema.add(_PERIOD, "string") if self.day else read_schema
        )
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, partitions)
        )

    def _resolve(self, partitions: Sequence[_CommitPartition]) -> DataFrame:
        """Read the given partitions, dropping rows superseded by later upserts or deletes within them."""
        df = self._load(partitions).where(F.col(_ACTION) != _DELETE)
        oldest_id = min((partition.number for partition in partitions), default=0)
        later_deltas = [
            partition
            for partition in partitions
            if partition.extent == _DELTA and partition.number > oldest_id
        ]
        if not (self.key and later_deltas):
            return df
        changes_df = self._load(later_deltas).where(F.col(_ACTION) != _ADD)
        latest_df = (
            changes_df.groupBy(*self.key)
            .agg(F.max(COMMIT).alias(COMMIT))
            .alias("later")
        )
        join_conditions = [
            F.col(f"held.{name}").eqNullSafe(F.col(f"later.{name}"))
            for name in self.key
        ]
        join_conditions.append(F.col(f"held.{COMMIT}") < F.col(f"later.{COMMIT}"))
        return df.alias("held").join(latest_df, join_conditions, "left_anti")

    def _fold(
        self,
        partitions: Sequence[_CommitPartition],
        periods: set[str],
        filter_fn: Callable[[DataFrame], DataFrame],
        commit_id: int | None,
    ) -> None:
        periods = periods | {
            partition.period for partition in partitions if partition.extent == _DELTA
        }
        df = self._resolve(
            [partition for partition in partitions if partition.period in periods]
        ).to(self.schema)
        self._replace(periods, filter_fn(df), commit_id)

    def _replace(
        self, periods: Collection[str], df: DataFrame, commit_id: int | None
    ) -> DataFrame:
        actions_df = self._actions(df, _ADD, None)
        if self.day and periods:
            # Write a no-op tombstone per period so its folder is created even if no rows remain.
            period_col = F.explode(F.split(F.lit(" ".join(periods)), " ")).alias(
                _PERIOD
            )
            placeholders_df = self.spark.range(1).select(
                period_col, F.lit(_DELETE).alias(_ACTION)
            )
            actions_df = actions_df.unionByName(
                placeholders_df, allowMissingColumns=True
            )
        return self._write(_FULL, commit_id, actions_df)

    def _actions(
        self, df: DataFrame, action: str, delete: DataFrame | None
    ) -> DataFrame:
        if missing_cols := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"the rows for {self.path} lack the columns {sorted(missing_cols)}"
            )
        actions_df = df.to(self.schema).withColumn(_ACTION, F.lit(action))
        if delete is not None:
            tombstones_df = delete.select(*self.key, F.lit(_DELETE).alias(_ACTION))
            actions_df = actions_df.unionByName(tombstones_df, allowMissingColumns=True)
        return (
            actions_df.withColumn(_PERIOD, self._period(self._live()))
            if self.day
            else actions_df
        )

    def _write(
        self, extent: str, commit_id: int | None, actions_df: DataFrame
    ) -> DataFrame:
        commit_root = _CommitPartition(
            extent, self.next_commit() if commit_id is None else commit_id
        )
        partition_cols = (
            [_PERIOD, *self.partition_by] if self.day else self.partition_by
        )
        if self.day:
            # Rebalance so the file count scales with period size, and sort so each row group spans few days.
            actions_df = actions_df.hint("rebalance", _PERIOD).sortWithinPartitions(
                *partition_cols, self.day
            )
        actions_df.write.mode("overwrite").option(_MARK_SUCCESS, True).partitionBy(
            *partition_cols
        ).parquet(self._folder(commit_root))
        partitions = self._parts(extent, commit_root.number)
        self._own_parts |= {commit_root, *partitions}
        return self._resolve(partitions).to(self.schema)
