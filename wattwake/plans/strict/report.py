"""Format the strict summary as a long-format metrics table or as text reports.

Both use the output of `compute_vessel_summary` and `speed_bands`, and omit metrics a vessel has no data for.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions.numbers import to_column
from wattwake.settings import STRICT, StrictRules
from wattwake.sources.text_files import write_text_files

REPORT_FILE = "summary.txt"
_SECTIONS = (
    (1, "overview", ("data_points",)),
    (2, "power", ("avg_watts", "max_watts")),
    (3, "speed", ("avg_knots", "max_knots")),
    (4, "efficiency", ("avg_efficiency",)),
    (
        6,
        "breakdown",
        ("idle_points", "moving_points", "avg_idle_watts", "avg_idle_amps"),
    ),
)
_BAND_SECTION_NO = 5
_BAND_METRICS = ("avg_efficiency", "avg_watts", "data_points")
_USAGE_SECTION_NO = 7
_USAGE_METRICS = (
    "engine_hours",
    "engine_seconds",
    "distance_nm",
    "large_gaps",
    "avg_speed_knots",
    "avg_interval_seconds",
    "energy_kwh",
)
_LABEL_WIDTH = 24


def build_report_metrics(summary: DataFrame, bands: DataFrame) -> DataFrame:
    """Unpivot `summary` and `bands` to one row per vessel, section and metric, without rounding."""

    def build_metric(
        section_no: int, section: Column, metric: str, value: Column
    ) -> Column:
        return F.struct(
            section.alias("section"),
            F.lit(metric).alias("metric"),
            F.lit(section_no).alias("section_no"),
            value.cast("double").alias("value"),
        )

    overall = [
        build_metric(number, F.lit(name), m, F.col(m))
        for number, name, metrics in _SECTIONS
        for m in metrics
    ]
    usage = [
        build_metric(
            _USAGE_SECTION_NO, F.lit("usage"), m, _null_if_no_segments(F.col(m))
        )
        for m in _USAGE_METRICS
    ]
    per_band = [
        build_metric(_BAND_SECTION_NO, F.concat(F.lit("band "), "band"), m, F.col(m))
        for m in _BAND_METRICS
    ]
    return (
        summary.select("vessel_id", F.inline(F.array(*overall, *usage)))
        .unionByName(bands.select("vessel_id", F.inline(F.array(*per_band))))
        .where(F.col("value").isNotNull())
    )


def render_reports(
    summary: DataFrame, bands: DataFrame, rules: StrictRules = STRICT
) -> DataFrame:
    """Render each vessel's `report` text with headings, units and rounded values."""
    band_line = F.format_string(
        f"  %-{_LABEL_WIDTH}s%.1f W/kn at %.0f W (%d rows)",
        F.concat("band", F.lit(" kn")),
        *_BAND_METRICS,
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("from_knots", band_line.alias("line")))
    )["line"]
    band_lines = bands.groupBy("vessel_id").agg(
        F.array_join(sorted_lines, "\n").alias("band_lines")
    )
    text = F.concat_ws(
        "\n\n",
        F.format_string("Engine report for vessel %d", "vessel_id"),
        *_format_sections(rules),
    )
    return summary.join(band_lines, "vessel_id", "left").select(
        "vessel_id", F.concat(text, F.lit("\n")).alias("report")
    )


def write_reports(reports: DataFrame, output_dir: str) -> None:
    """Write each report to `<output_dir>/<vessel id>/summary.txt`, overwriting any existing file."""
    path = F.concat_ws("/", "vessel_id", F.lit(REPORT_FILE))
    write_text_files(
        reports.select(path.alias("path"), F.col("report").alias("text")), output_dir
    )


def _format_sections(rules: StrictRules) -> list[Column]:
    def format_power(label: str, watts_col: str) -> Column:
        return _format_line(
            label, "%.0f W (%.1f kW)", watts_col, F.col(watts_col) / 1000
        )

    idle_draw_template = f"%.0f W (%.1f A at {rules.idle_display_volts:g} V)"
    usage_section = _format_section(
        "Engine use",
        _format_line(
            "Running time", "%.1f h (%.0f s)", "engine_hours", "engine_seconds"
        ),
        _format_line("Distance", "%.1f nm", "distance_nm"),
        _format_line(
            "Interruptions",
            f"%d longer than {rules.max_step_seconds:g} s",
            "large_gaps",
        ),
        _format_line("Distance per hour", "%.1f kn", "avg_speed_knots"),
        _format_line("Time between rows", "%.1f s on average", "avg_interval_seconds"),
        _format_line("Estimated energy", "%.2f kWh", "energy_kwh"),
    )
    return [
        _format_section(
            "Overview",
            _format_line("Rows under engine", "%d", "data_points"),
            _format_line(
                "Period",
                "%s to %s",
                F.col("first_ts").cast("string"),
                F.col("last_ts").cast("string"),
            ),
            _format_line("Distance", "%.2f nm", "distance_nm"),
        ),
        _format_section(
            "Power, moving or not",
            format_power("Mean", "avg_watts"),
            format_power("Peak", "max_watts"),
        ),
        _format_section(
            "Speed while moving",
            _format_line("Mean", "%.2f kn", "avg_knots"),
            _format_line("Top", "%.2f kn", "max_knots"),
        ),
        _format_section(
            "Efficiency while moving",
            _format_line("Mean", "%.1f W/kn", "avg_efficiency"),
        ),
        _format_section("Efficiency by speed", F.col("band_lines")),
        _format_section(
            "Idle and moving",
            _format_line(f"Below {rules.moving_knots:g} kn", "%d rows", "idle_points"),
            _format_line("Moving", "%d rows", "moving_points"),
            _format_line(
                "Mean idle draw", idle_draw_template, "avg_idle_watts", "avg_idle_amps"
            ),
        ),
        _null_if_no_segments(usage_section),
    ]


def _null_if_no_segments(value: Column) -> Column:
    """Return null for vessels with fewer than two rows, since engine usage is measured between rows."""
    return F.when(F.col("data_points") > 1, value)


def _format_line(label: str, template: str, *values: Column | str) -> Column:
    """Format a labelled line, or return null if the first value is null."""
    text = F.format_string(f"  {label:<{_LABEL_WIDTH}}{template}", *values)
    return F.when(to_column(values[0]).isNotNull(), text)


def _format_section(heading: str, *lines: Column) -> Column:
    """Format a heading and its lines, or return null if all lines are null."""
    return F.when(
        F.coalesce(*lines).isNotNull(), F.concat_ws("\n", F.lit(heading), *lines)
    )
