"""Parse CSV log files into lines, fields and typed values.

Spark's CSV reader matches columns by position and does not expose line numbers. Column order varies
by vessel and malformed lines must be traceable, so the text is parsed with string functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_QUOTED_FIELD = rf'(?<![^,])"(?:([^",]*+)"(?!")|{_QUOTED_TEXT}("))'
_MISSING = r"\A(?i:nan)?\z"
_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)


def lines(content: Column) -> Column:
    """Split text into lines, dropping the LF or CRLF line endings."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def parse_header(content: Column) -> Column:
    """Return the column names from the first line, ignoring any byte order mark."""
    first_line = F.substring_index(content, "\n", 1)
    has_newline = F.octet_length(first_line) < F.octet_length(content)
    header = F.when(has_newline, F.regexp_replace(first_line, r"\r\z", "")).otherwise(
        first_line
    )
    return fields(F.regexp_replace(header, r"\A\x{FEFF}", ""))


def fields(line: Column) -> Column:
    """Split a line into comma-separated fields, stripping enclosing double quotes.

    A quoted field containing a comma or a quote cannot be a reading or a required column name. It is
    replaced with one quote character, which preserves field positions and allows a plain split.
    """
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "$1$2")
    ).otherwise(line)
    return F.split(unquoted, ",")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line has a quoted field with no closing quote."""
    return line.contains('"') & ~line.rlike(_WELL_QUOTED_LINE)


def is_present(field: Column) -> Column:
    """Check that the field is not null, empty or 'nan' (case-insensitive)."""
    return field.isNotNull() & ~field.rlike(_MISSING)


def to_number(field: Column) -> Column:
    """Parse a decimal number with an optional exponent, returning null for any other text."""
    return F.when(field.rlike(_NUMBER), field.try_cast("double"))


def to_timestamp(field: Column) -> Column:
    """Parse a timestamp with a 'T' or space separator and up to six fractional digits; null if invalid."""
    return F.when(field.rlike(_TIMESTAMP), field.try_cast("timestamp_ntz"))
