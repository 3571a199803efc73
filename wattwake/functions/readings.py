"""Predicates and derived values for snapshot sensor readings, based on `FlaggedRules`.

The predicates operate on raw columns. Each has a lower and an upper bound, so it is false for NaN and
infinity, is null for a missing reading, and can be pushed down to the Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattwake.functions.numbers import to_column, finite_or_null, is_finite
from wattwake.settings import KNOTS_PER_METRE_PER_SECOND, FlaggedRules

# Maps sensor codes to table columns, in log file header order.
CODE_TO_COLUMN = {
    "soc": "soc",
    "voltage": "voltage",
    "current": "current_a",
    "gps_lat": "gps_lat",
    "gps_lon": "gps_lon",
    "gps_speed": "gps_speed",
}
READING_COLUMNS = tuple(CODE_TO_COLUMN.values())
READINGS_SCHEMA = ", ".join(f"{name} double" for name in READING_COLUMNS)
LOG_HEADER = ("timestamp", *CODE_TO_COLUMN)
ROW_KEY = ("vessel_id", "source_file", "line_no")


def finite_readings() -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces non-finite values with null in the six reading columns."""
    return {name: finite_or_null(name) for name in READING_COLUMNS}


def knots(metres_per_second: Column | str = "gps_speed") -> Column:
    """Convert speed over ground from metres per second to knots."""
    return to_column(metres_per_second) * KNOTS_PER_METRE_PER_SECOND


def battery_watts() -> Column:
    """Return battery power in watts: positive when charging, negative when discharging."""
    return F.col("voltage") * F.col("current_a")


def discharge_watts() -> Column:
    """Return the power of a discharging row in watts, as a positive number."""
    return F.col("voltage") * F.abs("current_a")


def valid_voltage(rules: FlaggedRules) -> Column:
    """Check that the voltage is within the drive battery's valid range."""
    return F.col("voltage").between(rules.min_voltage, rules.max_voltage)


def valid_current(rules: FlaggedRules) -> Column:
    """Check that the current is within the shunt's measurement range."""
    return F.col("current_a").between(-rules.max_current_a, rules.max_current_a)


def has_valid_battery_readings(rules: FlaggedRules) -> Column:
    """Check that both voltage and current are valid."""
    return valid_voltage(rules) & valid_current(rules)


def has_valid_soc() -> Column:
    """Check that the state of charge is between 0 and 100 percent."""
    return F.col("soc").between(0.0, 100.0)


def has_fix() -> Column:
    """Check whether the row has a GPS fix. The receiver reports 0 for an unknown coordinate."""
    return (
        is_finite("gps_lat")
        & is_finite("gps_lon")
        & (F.col("gps_lat") != 0)
        & (F.col("gps_lon") != 0)
    )


def has_valid_position() -> Column:
    """Check that the row has a GPS fix with latitude and longitude in range."""
    return (
        has_fix()
        & F.col("gps_lat").between(-90.0, 90.0)
        & F.col("gps_lon").between(-180.0, 180.0)
    )


def engine_on(rules: FlaggedRules) -> Column:
    """Check whether the battery readings are valid and show current being drawn."""
    return has_valid_battery_readings(rules) & (F.col("current_a") < 0)


def engine_idling(rules: FlaggedRules) -> Column:
    """Check whether the engine is on but draws no more than its idle current."""
    return engine_on(rules) & (F.col("current_a") >= rules.idle_current_a)


def is_engine_driving(rules: FlaggedRules) -> Column:
    """Check whether the engine draws more than its idle current."""
    return engine_on(rules) & (F.col("current_a") < rules.idle_current_a)


def is_moving(speed_knots: Column, rules: FlaggedRules) -> Column:
    """Check whether the speed is plausible and above that of a vessel swinging at anchor."""
    return speed_knots.between(rules.moving_knots, rules.max_knots)
