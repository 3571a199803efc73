"""Thresholds for the strict and flagged analyses, and logger settings.

Every job takes one of these objects, so a fleet with different engines or batteries can override the defaults,
for example ``FlaggedRules(min_voltage=22.0, max_voltage=30.0, battery_ah=200.0)``.
"""

from dataclasses import dataclass

KNOTS_PER_METRE_PER_SECOND = 1.94384
RETENTION_DAYS = 30

# The logger rejects a minimum interval at or below the floor and a maximum above the ceiling.
INTERVAL_FLOOR_MS = 100
INTERVAL_CEILING_MS = 600_000


@dataclass(frozen=True)
class StrictRules:
    """Thresholds for the strict analysis, which drops rows that do not reflect plausible engine operation."""

    max_knots: float = 8.0
    moving_knots: float = 0.5
    engine_current_a: float = -0.3
    max_watts: float = 11000.0
    max_efficiency: float = 2000.0
    max_step_seconds: float = 300.0
    band_knots: int = 2
    histogram_bins: int = 50
    idle_display_volts: float = 24.0


@dataclass(frozen=True)
class FlaggedRules:
    """Thresholds for the flagged analysis, which keeps every row and masks suspect readings."""

    min_voltage: float = 45.0
    max_voltage: float = 70.0
    max_current_a: float = 300.0
    idle_current_a: float = -0.5
    max_watts: float = 11000.0
    max_knots: float = 12.0
    moving_knots: float = 0.5
    max_segment_nm: float = 0.1
    max_step_seconds: float = 61.0
    max_pause_seconds: float = 300.0
    battery_ah: float = 300.0
    min_bin_rows: int = 3


@dataclass(frozen=True)
class LoggerSettings:
    """Default snapshot and flush settings for logger runs that do not specify their own."""

    buffer_size: int = 30
    min_interval_ms: int = 1000
    max_interval_ms: int = 60_000
    allowed_delay_seconds: float = 10.0

    def __post_init__(self) -> None:
        if self.min_interval_ms <= INTERVAL_FLOOR_MS:
            raise ValueError(
                f"the minimum interval must be above {INTERVAL_FLOOR_MS} ms"
            )
        if self.max_interval_ms <= self.min_interval_ms:
            raise ValueError("the maximum interval must be above the minimum interval")
        if self.max_interval_ms > INTERVAL_CEILING_MS:
            raise ValueError(
                f"the maximum interval must be at most {INTERVAL_CEILING_MS} ms"
            )


STRICT = StrictRules()
FLAGGED = FlaggedRules()
LOGGER = LoggerSettings()
