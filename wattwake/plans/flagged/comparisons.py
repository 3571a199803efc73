"""Efficiency comparisons across speeds, vessels and months, and reconciliation of the two analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import hours, truncate_to_month
from wattwake.functions.numbers import holds, total
from wattwake.operators.series import Series
from wattwake.operators.track import TRACK_ORDER, whole_track
from wattwake.plans.flagged.enrichment import efficiency_rows, with_meter_steps
from wattwake.plans.flagged.statistics import bin_centre_knots, speed_bins
from wattwake.plans.strict.cleaning import is_strict
from wattwake.plans.strict.statistics import with_segments
from wattwake.settings import FLAGGED, STRICT, FlaggedRules, StrictRules
from wattwake.sources.storage import reliable_checkpoint

# Floating-point means vary slightly between runs, so round to this precision before comparing.
_COMPARED_DECIMALS = 6


def estimate_remaining_range(
    log_df: DataFrame, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Estimate remaining miles and hours per speed bin from the latest charge; `is_best` flags the longest range."""
    latest_reading = F.max(F.struct(*TRACK_ORDER, "soc"))
    latest_soc_df = (
        log_df.where(F.col("ts").isNotNull() & readings.has_valid_soc())
        .groupBy("vessel_id")
        .agg(
            latest_reading["soc"].alias("last_soc"),
            latest_reading["ts"].alias("soc_ts"),
        )
    )
    rank_window = Window.partitionBy("vessel_id").orderBy(
        F.round("theoretical_range_nm", _COMPARED_DECIMALS).desc(), F.desc("bin_no")
    )
    remaining_nm = F.col("theoretical_range_nm") * F.col("last_soc") / 100
    return (
        speed_bins(log_df, rules)
        .join(latest_soc_df, "vessel_id", "left")
        .select(
            "vessel_id",
            "bin_no",
            "last_soc",
            "soc_ts",
            remaining_nm.alias("remaining_nm"),
            (remaining_nm / bin_centre_knots()).alias("remaining_hours"),
            (F.row_number().over(rank_window) == 1).alias("is_best"),
        )
    )


def rank_fleet(log_df: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Rank the vessels of each speed bin by watts per knot, and compare each with the exact median.

    A single bin can contain the whole fleet, so ranks and median are both derived from `Series` row numbers.
    """
    means_df = reliable_checkpoint(
        speed_bins(log_df, rules).select("bin_no", "vessel_id", "efficiency_mean")
    )
    mean = F.col("efficiency_mean")
    row_number = F.col("place")
    rounded_mean = F.round(mean, _COMPARED_DECIMALS)
    ranked_df = (
        Series.of(means_df, ["bin_no"], ["efficiency_mean", "vessel_id"])
        .numbered("place")
        .previous(next_better=rounded_mean)
        .latest(
            fleet_rank=F.when(
                ~rounded_mean.eqNullSafe(F.col("next_better")), row_number
            )
        )
        .rows()
        .join(means_df.groupBy("bin_no").agg(F.count("*").alias("vessels")), "bin_no")
    )
    median_rows_df = ranked_df.where(F.abs(2 * row_number - F.col("vessels") - 1) <= 1)
    return ranked_df.join(
        median_rows_df.groupBy("bin_no").agg(F.avg(mean).alias("fleet_median")),
        "bin_no",
    ).select(
        "bin_no",
        "vessel_id",
        "efficiency_mean",
        "vessels",
        "fleet_rank",
        "fleet_median",
        (mean / F.col("fleet_median")).alias("ratio_to_median"),
    )


def monthly_trend(log_df: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Compare each vessel's monthly consumption with its own baseline at the same speeds; an index above 1 is worse.

    The windows run on data pre-aggregated by month and speed bin, at most 144 rows per vessel per year.
    """
    monthly_bins_df = (
        efficiency_rows(log_df.where(F.col("ts").isNotNull()), rules)
        .groupBy("vessel_id", truncate_to_month("ts").alias("log_month"), "bin_no")
        .agg(F.count("*").alias("rows"), F.sum("efficiency").alias("observed"))
        .repartition("vessel_id")
    )
    bin_window = Window.partitionBy("vessel_id", "bin_no")
    baseline_efficiency = F.sum("observed").over(bin_window) / F.sum("rows").over(
        bin_window
    )
    monthly_df = (
        monthly_bins_df.withColumn("expected", baseline_efficiency * F.col("rows"))
        .groupBy("vessel_id", "log_month")
        .agg(
            F.sum("rows").alias("data_points"),
            (F.sum("observed") / F.sum("rows")).alias("efficiency_mean"),
            (F.sum("observed") / F.sum("expected")).alias("efficiency_index"),
        )
    )
    month_window = Window.partitionBy("vessel_id").orderBy("log_month")
    return monthly_df.withColumn(
        "previous_index", F.lag("efficiency_index").over(month_window)
    )


def reconcile_analyses(
    log_df: DataFrame, strict: StrictRules = STRICT, flagged: FlaggedRules = FLAGGED
) -> DataFrame:
    """Compare, per vessel, the rows each analysis classifies as engine operation and the resulting totals.

    Both analyses share the same sorted track, so the rows are shuffled only once.
    """
    in_strict = holds(is_strict(strict))
    in_flagged = holds(readings.engine_on(flagged))
    segments_df = with_segments(
        with_meter_steps(whole_track(log_df), flagged), in_strict, strict
    ).rows()
    return segments_df.groupBy("vessel_id").agg(
        F.count_if(in_strict & in_flagged).alias("both_rows"),
        F.count_if(in_strict & ~in_flagged).alias("strict_only_rows"),
        F.count_if(~in_strict & in_flagged).alias("flagged_only_rows"),
        F.count_if(~in_strict & ~in_flagged).alias("neither_rows"),
        total("segment_nm").alias("strict_distance_nm"),
        total("distance_nm").alias("flagged_distance_nm"),
        hours(total("counted_us")).alias("strict_engine_hours"),
        hours(total("engine_step_us")).alias("flagged_engine_hours"),
    )
