"""Battery capacity estimation and imputation of missing state of charge (SOC)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import hour_start, hours, seconds_to_micros
from wattwake.functions.numbers import clamp, holds
from wattwake.functions.readings import ROW_KEY
from wattwake.operators.track import dated_track, with_step
from wattwake.plans.models.holdout import is_held_out
from wattwake.settings import FLAGGED, FlaggedRules

_SOC_DECIMALS = 6
_FEATURES = ("voltage", "current_a")
_SPIKE_DEVIATIONS = 3.0


def estimate_capacity(log: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Estimate each vessel's battery capacity by regressing SOC change on net ampere-hours.

    Steps are aggregated by hour because the change in a single step is below the monitor's resolution.
    Rows with a full or empty battery are excluded, since SOC does not respond to current at those limits.
    """
    is_usable = holds(
        readings.valid_current(rules) & (F.col("soc") > 0) & (F.col("soc") < 100)
    )
    steps = with_step(dated_track(log), is_usable.alias("usable"), "soc").rows()
    is_valid_step = (
        is_usable
        & F.col("before.usable")
        & F.col("step_us").between(1, seconds_to_micros(rules.max_step_seconds))
    )
    hourly = (
        steps.where(is_valid_step)
        .groupBy("vessel_id", hour_start("ts"))
        .agg(
            F.sum(F.col("current_a") * hours("step_us")).alias("flow_ah"),
            F.round(F.sum(F.col("soc") - F.col("before.soc")), _SOC_DECIMALS).alias(
                "soc_gain"
            ),
        )
    )
    sum_of_products = F.sum(F.col("flow_ah") * F.col("soc_gain"))
    capacity = F.when(
        sum_of_products > 0,
        100 * F.sum(F.col("flow_ah") * F.col("flow_ah")) / sum_of_products,
    )
    return hourly.groupBy("vessel_id").agg(
        F.count("*").alias("hours_used"),
        capacity.alias("capacity_ah"),
        (capacity / rules.battery_ah).alias("ratio_to_assumed"),
    )


@dataclass(frozen=True)
class ChargeModel:
    """Linear regression of state of charge on voltage and current.

    Resting voltage tracks the charge, and current shifts the measured voltage through the battery's
    internal resistance. The fleet's drive batteries are similar, so all vessels share one model.
    """

    intercept: float
    per_volt: float
    per_amp: float
    residual_std: float

    @classmethod
    def fit(cls, df: DataFrame) -> "ChargeModel | None":
        """Fit by least squares, then refit once without voltage-spike outliers. Return None for empty input."""
        initial_model = cls._least_squares(df)
        if initial_model is None:
            return None
        is_inlier = (
            F.abs(F.col("soc") - initial_model._linear())
            <= _SPIKE_DEVIATIONS * initial_model.residual_std
        )
        return cls._least_squares(df.where(is_inlier)) or initial_model

    def estimate(self) -> Column:
        """Return the estimated state of charge, clamped to [0, 100]."""
        return clamp(self._linear(), 0.0, 100.0)

    def _linear(self) -> Column:
        return (
            self.intercept
            + self.per_volt * F.col("voltage")
            + self.per_amp * F.col("current_a")
        )

    @classmethod
    def _least_squares(cls, df: DataFrame) -> "ChargeModel | None":
        """Solve the normal equations from a single aggregation. A constant feature gets zero weight."""
        columns = [*_FEATURES, "soc"]
        count, means, covariances = df.agg(
            F.count("*"),
            F.array(*[F.avg(name) for name in columns]),
            F.array(*[F.covar_pop(x, y) for x in columns for y in columns]),
        ).first()
        if not count:
            return None
        cov_matrix = np.reshape(covariances, (len(columns), len(columns)))
        weights = np.linalg.lstsq(
            cov_matrix[:-1, :-1], cov_matrix[:-1, -1], rcond=None
        )[0]
        residual_variance = max(cov_matrix[-1, -1] - weights @ cov_matrix[:-1, -1], 0.0)
        return cls(
            float(means[-1] - weights @ means[:-1]),
            *weights.tolist(),
            float(np.sqrt(residual_variance)),
        )


def estimate_state_of_charge(
    log: DataFrame, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Estimate SOC for rows where it is 'missing' and for the 'held_out' days used to evaluate the model."""
    valid_rows = log.where(
        F.col("ts").isNotNull() & readings.has_valid_battery_readings(rules)
    )
    has_label = holds(readings.has_valid_soc())
    model = ChargeModel.fit(valid_rows.where(readings.has_valid_soc() & ~is_held_out()))
    return valid_rows.where(~has_label | is_held_out()).select(
        *ROW_KEY,
        F.when(has_label, "held_out").otherwise("missing").alias("role"),
        F.when(has_label, F.col("soc")).alias("actual_soc"),
        (model.estimate() if model else F.lit(None).cast("double")).alias(
            "estimated_soc"
        ),
    )
