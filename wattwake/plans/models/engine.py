"""Engine models: robust efficiency curves, power curves, power demand and operating modes."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.functions import readings
from wattwake.functions.numbers import clamp, zero_if_null, has_multiple_values
from wattwake.functions.readings import ROW_KEY
from wattwake.operators.clipping import sigma_clip
from wattwake.operators.kmeans import kmeans
from wattwake.plans.flagged.enrichment import efficiency_rows
from wattwake.plans.models.holdout import evaluate_against_baseline, is_held_out
from wattwake.settings import FLAGGED, FlaggedRules
from wattwake.sources.storage import reliable_checkpoint, stage
from wattwake.sources.tables import write_table

logger = logging.getLogger(__name__)

OUTLIER_DEVIATIONS = 3.0
MIN_CURVE_ROWS = 10
OPERATING_MODES = 5
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
_CURVE_STEPS_PER_KNOT = 4
# Shrinkage strength: at this row count, a vessel's own data and the fleet curve have equal weight.
_PRIOR_ROWS = 20


def compute_clipped_efficiency(
    log: DataFrame,
    num_stddevs: float = OUTLIER_DEVIATIONS,
    rules: FlaggedRules = FLAGGED,
) -> DataFrame:
    """Compute efficiency per vessel and speed bin, sigma-clipping outliers until convergence."""
    clipped = sigma_clip(
        efficiency_rows(log, rules), ["vessel_id", "bin_no"], "efficiency", num_stddevs
    )
    eligible_bins = clipped.where(
        F.col("kept") + F.col("removed") >= rules.min_bin_rows
    )
    return eligible_bins.withColumnsRenamed(
        {"mean": "efficiency_mean", "std": "efficiency_std"}
    )


def compute_efficiency_quantiles(
    log: DataFrame, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Compute approximate fleet-wide efficiency quantiles per speed bin using mergeable sketches."""
    quantiles = F.percentile_approx(
        "efficiency", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        efficiency_rows(log, rules)
        .groupBy("bin_no")
        .agg(
            F.count("*").alias("data_points"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)]
        )
    )


def fit_power_curves(
    log: DataFrame, min_rows: int = MIN_CURVE_ROWS, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Fit watts = coefficient * knots ^ exponent for each vessel by log-log least squares."""
    y, x = F.log("watts"), F.log("knots")
    fits = (
        _get_underway_rows(log, rules)
        .groupBy("vessel_id")
        .agg(
            F.count("*").alias("data_points"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_slope(y, x).alias("exponent"),
            F.when(has_multiple_values("watts"), F.regr_r2(y, x)).alias("r_squared"),
            has_multiple_values("knots").alias("has_two_speeds"),
        )
    )
    return fits.where(
        (F.col("data_points") >= min_rows) & F.col("has_two_speeds")
    ).select(
        "vessel_id",
        "data_points",
        F.exp("intercept").alias("coefficient"),
        "exponent",
        "r_squared",
        F.exp(F.col("intercept") + F.col("exponent") * F.log(F.lit(5.0))).alias(
            "watts_at_5_knots"
        ),
    )


@dataclass(frozen=True)
class DemandModel:
    """Engine power modelled as a fleet-wide speed curve times a per-vessel factor, stored in log space.

    The curve is a lookup table of quarter-knot bins, since no power law fits both manoeuvring and hull
    speed. The factor is shrunk toward 1 for vessels with few rows, and is 1 for unseen vessels.
    """

    fleet_curve: list[float]
    vessel_offsets: DataFrame
    mean_watts: float | None
    max_watts: float

    @classmethod
    def fit(cls, df: DataFrame, rules: FlaggedRules = FLAGGED) -> "DemandModel":
        """Fit the model in a single pass over the output of `efficiency_rows`."""
        bin_stats = reliable_checkpoint(
            df.groupBy("vessel_id", _curve_bin_index().alias("step")).agg(
                F.count("*").alias("rows"),
                F.sum("watts").alias("watts"),
                F.sum(F.log("watts")).alias("log_watts"),
            )
        )
        bin_means = sorted(
            bin_stats.groupBy("step").agg(F.sum("log_watts") / F.sum("rows")).collect()
        )
        bin_indices = range(int(rules.max_knots * _CURVE_STEPS_PER_KNOT) + 1)
        curve = (
            np.interp(bin_indices, *zip(*bin_means, strict=True)).tolist()
            if bin_means
            else []
        )
        residual = F.col("log_watts") - F.col("rows") * _lookup_curve_value(
            curve, F.col("step")
        )
        offsets = bin_stats.groupBy("vessel_id").agg(
            (F.sum(residual) / (F.sum("rows") + _PRIOR_ROWS)).alias("offset")
        )
        mean_watts = bin_stats.agg(F.sum("watts") / F.sum("rows")).first()[0]
        return cls(curve, stage(offsets), mean_watts, rules.max_watts)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_watts` using only `vessel_id` and `knots`; null if the training set was empty."""
        watts = F.exp(
            _lookup_curve_value(self.fleet_curve, _curve_bin_index())
            + zero_if_null("offset")
        )
        joined = df.join(self.vessel_offsets, "vessel_id", "left")
        return joined.withColumn(
            "predicted_watts", clamp(watts, 0.0, self.max_watts)
        ).drop("offset")


def score_demand_model(
    log: DataFrame, output_dir: str, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Return actual and predicted power for the held-out days, using a `DemandModel` trained on the rest.

    The errors of the model and of a training-mean baseline are logged and written to
    `<output_dir>/demand_errors`.
    """
    underway_rows = _get_underway_rows(log, rules)
    model = DemandModel.fit(underway_rows.where(~is_held_out()), rules)
    predictions = model.predict(underway_rows.where(is_held_out())).select(
        *ROW_KEY,
        F.col("knots").alias("speed_knots"),
        F.col("watts").alias("actual_watts"),
        "predicted_watts"
    )
    errors = evaluate_against_baseline(
        predictions, "actual_watts", "predicted_watts", model.mean_watts
    )
    template = "mean error on {held_out_rows} held-out rows: {model_error} W; of a constant: {constant_error} W"
    log_rows(
        logger, logging.INFO, write_table(errors, output_dir, "demand_errors"), template
    )
    return predictions


def cluster_operating_modes(
    log: DataFrame, num_modes: int = OPERATING_MODES, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Run k-means on speed and signed battery power, each scaled by its limit. Order clusters by descending draw."""
    knots = readings.knots()
    watts = readings.battery_watts()
    in_range = knots.between(0, rules.max_knots) & watts.between(
        -rules.max_watts, rules.max_watts
    )
    points = log.where(readings.has_valid_battery_readings(rules) & in_range).select(
        (knots / rules.max_knots).alias("x"), (watts / rules.max_watts).alias("y")
    )
    clusters = kmeans(points, num_modes)
    columns = {
        "mode_no": pa.array(range(1, len(clusters) + 1), pa.int32()),
        "centre_knots": pa.array(
            [cluster.x * rules.max_knots for cluster in clusters], pa.float64()
        ),
        "centre_watts": pa.array(
            [cluster.y * rules.max_watts for cluster in clusters], pa.float64()
        ),
        "row_count": pa.array([cluster.size for cluster in clusters], pa.int64()),
        "squared_error": pa.array(
            [cluster.squared_error for cluster in clusters], pa.float64()
        ),
    }
    return log.sparkSession.createDataFrame(pa.table(columns))


def _get_underway_rows(log: DataFrame, rules: FlaggedRules) -> DataFrame:
    return efficiency_rows(log, rules).where(F.col("knots") >= rules.moving_knots)


def _curve_bin_index() -> Column:
    return F.floor(F.col("knots") * _CURVE_STEPS_PER_KNOT).cast("int")


def _lookup_curve_value(curve: list[float], bin_index: Column) -> Column:
    return F.get(F.array(*map(F.lit, curve)).cast("array<double>"), bin_index)
