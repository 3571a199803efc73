"""Filter a sensor log to rows of plausible engine operation."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions.numbers import holds, is_finite
from wattwake.functions.readings import discharge_watts, knots
from wattwake.settings import STRICT, StrictRules


def _cleaning_stages(rules: StrictRules) -> dict[str, Column]:
    """Return the cleaning stages in order, mapping each rejection reason to the predicate a row must pass."""
    return {
        "missing_gps": is_finite("gps_lat")
        & is_finite("gps_lon")
        & is_finite("gps_speed"),
        "zero_position": (F.col("gps_lat") != 0) | (F.col("gps_lon") != 0),
        "missing_electrical": is_finite("voltage") & is_finite("current_a"),
        "over_speed": knots() <= rules.max_knots,
        "charging": F.col("current_a") < 0,
        "low_draw": F.col("current_a") <= rules.engine_current_a,
        "over_power": discharge_watts() <= rules.max_watts,
    }


def is_strict(rules: StrictRules = STRICT) -> Column:
    """Return true for rows that pass every cleaning stage."""
    return reduce(and_, _cleaning_stages(rules).values())


def operation_columns(rules: StrictRules = STRICT) -> dict[str, Column]:
    """Return speed, power and motion columns for cleaned rows. `efficiency` is null when idle and for outliers."""
    is_moving = knots() >= rules.moving_knots
    efficiency = F.try_divide(discharge_watts(), knots())
    return {
        "speed_knots": knots(),
        "current_consumption": F.abs("current_a"),
        "power_watts": discharge_watts(),
        "motion": F.when(is_moving, "moving").otherwise("idle"),
        "efficiency": F.when(
            is_moving & (efficiency <= rules.max_efficiency), efficiency
        ),
    }


def clean_rows(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Apply the strict filters and add the `operation_columns`."""
    return log.where(is_strict(rules)).withColumns(operation_columns(rules))


def get_moving_rows(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Return the cleaned rows with a non-null efficiency."""
    return clean_rows(log, rules).where(F.col("efficiency").isNotNull())


def build_cleaning_audit(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Count removed and remaining rows per vessel and cleaning stage in a single pass."""
    stages = list(enumerate(_cleaning_stages(rules).items(), start=1))
    failures = [
        F.when(~holds(predicate), stage_no) for stage_no, (_, predicate) in stages
    ]
    first_failed_stage = F.col("fails_at")
    stage_counts = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.count_if(first_failed_stage == stage_no).alias("removed"),
            F.count_if(first_failed_stage > stage_no).alias("kept"),
        )
        for stage_no, (name, _) in stages
    ]
    return (
        log.withColumn("fails_at", F.coalesce(*failures, F.lit(len(stages) + 1)))
        .groupBy("vessel_id")
        .agg(F.array(*stage_counts).alias("stages"))
        .select("vessel_id", F.inline("stages"))
    )
