"""Streaming jobs over sensor snapshots. Rows with a null timestamp are dropped."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import to_date, date_range, hours, truncate_to_month
from wattwake.functions.numbers import holds, total
from wattwake.operators.series import Series
from wattwake.operators.track import TRACK_ORDER
from wattwake.plans.flagged.enrichment import (
    odometer_increment_nm,
    engine_state,
    gps_fix,
    leg_nm,
    time_steps,
    with_meter_steps,
)
from wattwake.plans.flagged.statistics import efficiency_curve
from wattwake.settings import FLAGGED, FlaggedRules
from wattwake.sources.tables import SCHEMAS
from wattwake.streaming.job import StreamJob, upsert_aggregates

ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"

_CURVE_SCHEMA = (
    "log_month date, bin_no int, data_points bigint, efficiency_mean double, efficiency_std double, "
    "power_mean double, theoretical_range_nm double"
)
_WINDOWS_SCHEMA = (
    "vessel_id bigint, window_start timestamp_ntz, row_count bigint, bad_electrical bigint, bad_gps bigint, "
    "log_date date"
)
_ENGINE_STATE_TYPE = "struct<ts:timestamp_ntz,running:boolean,idling:boolean>"
_GPS_FIX_TYPE = "struct<lat:double,lon:double>"
_DAILY_METERS_SCHEMA = (
    "vessel_id bigint, log_date date, row_count bigint, odometer_nm double, engine_us bigint, idling_us bigint, "
    f"opening_state {_ENGINE_STATE_TYPE}, closing_state {_ENGINE_STATE_TYPE}, opening_fix {_GPS_FIX_TYPE}, closing_fix {_GPS_FIX_TYPE}"
)
_METERS_SCHEMA = (
    "vessel_id bigint, row_count bigint, last_ts timestamp_ntz, engine_hours double, idling_hours double, "
    "odometer_nm double"
)


class FleetEfficiencyCurve(StreamJob):
    """Aggregates fleet efficiency and range by month and speed bin. The state grows by twelve rows a month."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, rules: FlaggedRules = FLAGGED
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self._curve = self._table("curve", _CURVE_SCHEMA, ["log_month", "bin_no"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.where(F.col("ts").isNotNull())
        return efficiency_curve(
            timestamped, truncate_to_month("ts").alias("log_month"), self.rules
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._curve.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._curve.read()


class QualityAlerts(StreamJob):
    """Raises alerts for sliding windows in which most of a vessel's rows have invalid battery or GPS readings.

    An alert is retracted if later rows bring its window back to or below the threshold.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: FlaggedRules = FLAGGED
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        key = ["vessel_id", "log_date", "window_start"]
        self._windows = self._table("windows", _WINDOWS_SCHEMA, key, day="log_date")
        self._alerts = self._table("alerts", _WINDOWS_SCHEMA, key, day="log_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "vessel_id",
            F.window("ts", ALERT_WINDOW, ALERT_SLIDE)["start"].alias("window_start"),
            (~holds(readings.has_valid_battery_readings(self.rules))).alias(
                "bad_electrical"
            ),
            (~holds(readings.has_fix())).alias("bad_gps"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        fault_columns = ("bad_electrical", "bad_gps")
        partial_aggs = batch.groupBy(
            "vessel_id", to_date("window_start").alias("log_date"), "window_start"
        ).agg(
            F.count("*").alias("row_count"),
            *[F.count_if(name).alias(name) for name in fault_columns],
        )
        sums = {name: F.sum(name) for name in ("row_count", *fault_columns)}
        windows = upsert_aggregates(self._windows, partial_aggs, batch_id, **sums)
        exceeds_threshold = 2 * F.greatest(*fault_columns) > F.col("row_count")
        existing_alerts = self._alerts.read(batch_id, days=windows)
        retracted_alerts = existing_alerts.join(
            windows.where(~exceeds_threshold), self._alerts.key, "left_semi"
        )
        self._alerts.upsert(
            windows.where(exceeds_threshold), batch_id, delete=retracted_alerts
        )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("log_date")


class EngineMeter(StreamJob):
    """Maintains each vessel's odometer and hour meters, with exact results even for out-of-order rows.

    A late row changes the increments on either side of it, so raw rows are retained. Only the days affected
    by a batch are recomputed, each as its totals plus its first and last engine state and GPS fix. Daily
    summaries are rolled up into the affected months, and monthly summaries into each vessel's lifetime totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: FlaggedRules = FLAGGED
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self._rows = self._table(
            "rows", f"{SCHEMAS['sensor_log']}, log_date date", day="log_date"
        )
        self._days = self._table(
            "days", _DAILY_METERS_SCHEMA, ["vessel_id", "log_date"], day="log_date"
        )
        self._months = self._table(
            "months", _DAILY_METERS_SCHEMA, ["vessel_id", "log_date"]
        )
        self._meters = self._table("meters", _METERS_SCHEMA, ["vessel_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("ts").isNotNull()).withColumn(
            "log_date", to_date("ts")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_rows = self._rows.append(batch, batch_id)
        day_keys = new_rows.select(*self._days.key).distinct()
        existing_rows = self._rows.read(batch_id, days=day_keys).join(
            day_keys, day_keys.columns, "left_semi"
        )
        daily = self._days.upsert(
            self._summarise_days(new_rows.unionByName(existing_rows)), batch_id
        )

        month = truncate_to_month("log_date")
        month_keys = daily.select("vessel_id", month.alias("log_date")).distinct()
        lookup_keys = month_keys.withColumn(
            "log_date", F.explode(date_range("log_date", F.last_day("log_date")))
        )
        month_days = self._days.read(batch_id + 1, days=lookup_keys).join(
            lookup_keys, lookup_keys.columns, "left_semi"
        )
        monthly = self._months.upsert(self._chained(month_days, month), batch_id)
        lifetime = self._chained(
            self._months.read(batch_id + 1).join(monthly, "vessel_id", "left_semi"),
            F.lit(0),
        )
        hour_columns = {
            "engine_hours": hours("engine_us"),
            "idling_hours": hours("idling_us"),
        }
        self._meters.upsert(
            lifetime.withColumns(
                {"last_ts": F.col("closing_state.ts"), **hour_columns}
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._meters.read()

    def _summarise_days(self, rows: DataFrame) -> DataFrame:
        steps = with_meter_steps(
            Series.of(rows, self._days.key, TRACK_ORDER), self.rules
        ).with_ordinal("ordinal")
        state, fix = engine_state(self.rules), gps_fix()
        fix_ordinal = F.when(readings.has_fix(), F.col("ordinal"))
        return (
            steps.rows()
            .groupBy(*self._days.key)
            .agg(
                F.count("*").alias("row_count"),
                total("distance_nm").alias("odometer_nm"),
                F.sum("engine_step_us").alias("engine_us"),
                F.sum("idling_step_us").alias("idling_us"),
                F.min_by(state, "ordinal").alias("opening_state"),
                F.max_by(state, "ordinal").alias("closing_state"),
                F.min_by(fix, fix_ordinal).alias("opening_fix"),
                F.max_by(fix, fix_ordinal).alias("closing_fix"),
            )
        )

    def _chained(self, summaries: DataFrame, period: Column) -> DataFrame:
        """Roll up summaries by vessel and period, including the increments between consecutive summaries."""
        period_window = Window.partitionBy("vessel_id", "period").orderBy("log_date")
        preceding = period_window.rowsBetween(Window.unboundedPreceding, -1)
        with_previous = summaries.withColumn("period", period).withColumns(
            {
                f"last_{name}": F.last(f"closing_{name}", ignorenulls=True).over(
                    preceding
                )
                for name in ("state", "fix")
            }
        )
        boundary_nm = odometer_increment_nm(
            leg_nm(F.col("last_fix"), F.col("opening_fix"), self.rules), self.rules
        )
        fix_date = F.when(F.col("opening_fix").isNotNull(), F.col("log_date"))
        return (
            with_previous.withColumns(
                time_steps(F.col("last_state"), F.col("opening_state"), self.rules)
            )
            .groupBy("vessel_id", "period")
            .agg(
                F.sum("row_count").alias("row_count"),
                (F.sum("odometer_nm") + F.sum(boundary_nm)).alias("odometer_nm"),
                (F.sum("engine_us") + F.sum("engine_step_us")).alias("engine_us"),
                (F.sum("idling_us") + F.sum("idling_step_us")).alias("idling_us"),
                F.min_by("opening_state", "log_date").alias("opening_state"),
                F.max_by("closing_state", "log_date").alias("closing_state"),
                F.min_by("opening_fix", fix_date).alias("opening_fix"),
                F.max_by("closing_fix", fix_date).alias("closing_fix"),
            )
            .withColumnRenamed("period", "log_date")
        )
