"""Day-based holdout split and model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions.clock import to_date

HOLDOUT_INTERVAL_DAYS = 5


def is_held_out() -> Column:
    """Return true on every fifth day of the month, or null if `ts` is null.

    Whole days are held out to avoid data leakage, since rows seconds apart are near-duplicates.
    """
    return F.dayofmonth(to_date("ts")) % HOLDOUT_INTERVAL_DAYS == 0


def evaluate_against_baseline(
    df: DataFrame, actual_col: str, predicted_col: str, baseline: float | None
) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a constant baseline."""
    return df.agg(
        F.count(actual_col).alias("held_out_rows"),
        F.avg(F.abs(F.col(actual_col) - F.col(predicted_col))).alias("model_error"),
        F.avg(F.abs(F.col(actual_col) - F.lit(baseline).cast("double"))).alias(
            "constant_error"
        ),
    )
