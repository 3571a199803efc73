"""Datasets for the efficiency and power charts. Rendering is left to downstream tools."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwake.functions.numbers import zero_if_null
from wattwake.functions.readings import ROW_KEY
from wattwake.plans.strict.cleaning import clean_rows, get_moving_rows
from wattwake.plans.strict.statistics import efficiency_range_aggregates
from wattwake.settings import STRICT, StrictRules
from wattwake.sources.storage import stage

SAMPLE_POINTS = 500
# Cell size of the density chart grid, and the lower bound of its speed axis.
CELL_KNOTS = 0.25
CELL_WATTS = 250.0
MIN_AXIS_KNOTS = -0.5


def build_chart_series(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Build the points for the three scatter charts. The time series uses `ts` as its axis and has a null `x`."""
    speed = F.col("speed_knots")
    efficiency = F.col("efficiency")

    def build_point(chart: str, x: Column, y: Column) -> Column:
        return F.struct(
            F.lit(chart).alias("chart"), x.cast("double").alias("x"), y.alias("y")
        )

    points = F.array(
        build_point("power_vs_speed", speed, F.col("power_watts")),
        build_point("efficiency_vs_speed", speed, efficiency),
        build_point(
            "efficiency_over_time",
            F.lit(None),
            F.when(F.col("ts").isNotNull(), efficiency),
        ),
    )
    valid_points = (
        clean_rows(log, rules)
        .select(*ROW_KEY, "ts", F.inline(points))
        .where(F.col("y").isNotNull())
    )
    return valid_points.select("chart", *ROW_KEY, "ts", "x", "y")


def build_efficiency_histogram(
    log: DataFrame, rules: StrictRules = STRICT, summary: DataFrame | None = None
) -> DataFrame:
    """Build an equal-width histogram between each vessel's min and max efficiency, including empty bins.

    Pass a stored `compute_vessel_summary` result as `summary` to avoid an extra scan for the min and max.
    """
    num_bins = rules.histogram_bins
    values = get_moving_rows(log, rules).select("vessel_id", "efficiency")
    if summary is None:
        # Stage the table so that Spark knows its size and can broadcast it if it is small enough.
        summary = stage(values.groupBy("vessel_id").agg(*efficiency_range_aggregates()))
    min_value = F.col("min_efficiency")
    max_value = F.col("max_efficiency")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = summary.select(
        "vessel_id",
        (min_value - padding).alias("low"),
        (max_value + padding).alias("high"),
    )
    ranges = ranges.where(F.col("low").isNotNull())
    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_no = F.least(
        F.floor(F.try_divide(F.col("efficiency") - low, width) * num_bins),
        F.lit(num_bins - 1),
    )
    counts = (
        values.join(ranges, "vessel_id")
        .groupBy("vessel_id", bin_no.cast("int").alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    return all_bins.join(counts, ["vessel_id", "bin_no"], "left").select(
        "vessel_id",
        "bin_no",
        (low + width * F.col("bin_no") / num_bins).alias("bin_low"),
        (low + width * (F.col("bin_no") + 1) / num_bins).alias("bin_high"),
        zero_if_null("count").alias("frequency"),
    )


def build_power_speed_grid(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Count rows and distinct vessels per cell of the fleet-wide power-versus-speed grid."""
    speed = F.col("speed_knots")
    watts = F.col("power_watts")
    cells = (
        clean_rows(log, rules)
        .where((speed >= MIN_AXIS_KNOTS) & (watts >= 0))
        .groupBy(
            F.floor(speed / CELL_KNOTS).cast("int").alias("speed_cell"),
            F.floor(watts / CELL_WATTS).cast("int").alias("power_cell"),
        )
        .agg(
            F.count("*").alias("points"), F.count_distinct("vessel_id").alias("vessels")
        )
    )
    speed_bin_total = F.sum("points").over(Window.partitionBy("speed_cell"))
    return cells.withColumn("share_of_speed", F.col("points") / speed_bin_total)


def sample_points(
    log: DataFrame, sample_size: int = SAMPLE_POINTS, rules: StrictRules = STRICT
) -> DataFrame:
    """Sample up to `sample_size` cleaned rows per vessel, uniformly and without replacement.

    Selects the rows with the smallest key hashes, so the sample is independent of input order and
    partitioning. A hash threshold limits ranking to about twice the sample size plus a margin;
    the probability that this leaves too few candidates is below 1e-30.
    """
    points = clean_rows(log, rules).select(*ROW_KEY, "speed_knots", "power_watts")
    row_counts = stage(
        points.groupBy("vessel_id").agg(F.count("*").alias("population"))
    )
    key_hash = F.xxhash64(*ROW_KEY)
    candidates = points.join(row_counts, "vessel_id").where(
        (key_hash / 2.0**64 + 0.5) * F.col("population") <= 2 * sample_size + 200
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("vessel_id").orderBy(key_hash, "source_file", "line_no")
    )
    sampled = candidates.withColumn("draw_no", hash_rank).where(
        F.col("draw_no") <= sample_size
    )
    return sampled.select(
        "vessel_id",
        "draw_no",
        "population",
        "source_file",
        "line_no",
        "speed_knots",
        "power_watts",
    )
