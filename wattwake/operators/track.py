"""A vessel's track: its snapshots in time order, across files and days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions.clock import to_date, seconds_to_micros, micros_between
from wattwake.functions.numbers import holds
from wattwake.operators.series import Series

# Source file and line number break timestamp ties, making the order deterministic.
TRACK_ORDER = ("ts", "source_file", "line_no")
_UNDATED_DAY = -(2**31)


def whole_track(log: DataFrame) -> Series:
    """Return one series per vessel with all of its rows; null timestamps sort last."""
    return Series.of(
        log.withColumn("undated", F.col("ts").isNull()),
        ["vessel_id"],
        ["undated", *TRACK_ORDER],
    )


def dated_track(log: DataFrame) -> Series:
    """Return one series per vessel, excluding rows with a null timestamp."""
    return Series.of(log, ["vessel_id"], TRACK_ORDER).where(F.col("ts").isNotNull())


def daily_tracks(
    df: DataFrame,
    order_by: Sequence[str] = TRACK_ORDER,
    sized_by: DataFrame | None = None,
) -> Series:
    """Return one series per vessel and day, plus one per vessel for rows with a null timestamp."""
    day = {"day_key": F.coalesce(F.unix_date(to_date("ts")), F.lit(_UNDATED_DAY))}
    return Series.of(
        df.withColumns(day),
        ["vessel_id", *day],
        order_by,
        sized_by and sized_by.withColumns(day),
    )


def with_step(track: Series, *lag_cols: Column | str) -> Series:
    """Add `before`, a struct of the previous row's `ts` and `lag_cols`, and `step_us`, the time since that row."""
    lagged = track.previous(before=F.struct("ts", *lag_cols))
    return lagged.with_columns(step_us=micros_between("before.ts", "ts"))


def sessionize(
    track: Series,
    session_col: str,
    condition: Column,
    max_gap_seconds: float,
    lag_cols: Sequence[str] = (),
    constant: Sequence[str] = (),
) -> Series:
    """Return the rows matching `condition`, with a session number in `session_col` starting at 1 per vessel.

    A session ends at a non-matching row, at a gap over `max_gap_seconds`, or when a `constant` column changes.
    The rows get the columns of `with_step`, except that `step_us` is null at the start of a session.
    """
    lagged = with_step(
        track.with_columns(is_member=holds(condition)),
        "is_member",
        *lag_cols,
        *constant
    )
    same_session = F.col("before.is_member") & (
        F.col("step_us") <= seconds_to_micros(max_gap_seconds)
    )
    for column in constant:
        same_session &= F.col(column) == F.col("before")[column]
    session_rows = lagged.where(F.col("is_member")).with_columns(
        step_us=F.when(same_session, F.col("step_us"))
    )
    return session_rows.numbered(session_col, starts=F.col("step_us").isNull())
