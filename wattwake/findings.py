"""Logging for records that a job skipped, removed or rejected."""

import logging

from pyspark.sql import DataFrame

_MAX_LOGGED_ROWS = 20


def log_rows(logger: logging.Logger, level: int, df: DataFrame, template: str) -> None:
    """Log the first rows in sort order, using a `str.format` template with column names as fields.

    A fleet can produce millions of findings, so log output is capped. The job's output tables contain the full set.
    """
    if not logger.isEnabledFor(level):
        return
    rows = df.orderBy(*df.columns).limit(_MAX_LOGGED_ROWS + 1).collect()
    for row in rows[:_MAX_LOGGED_ROWS]:
        logger.log(level, template.format(**row.asDict()))
    if len(rows) > _MAX_LOGGED_ROWS:
        logger.log(level, "further lines of this kind are left out of the log")
