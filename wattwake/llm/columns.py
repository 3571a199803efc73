"""Column expressions shared by the text operators, implemented with built-in Spark functions only."""

import string
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX_SUM_BLOCK_SIZE = 256
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def text_or_empty(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name)), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"scratch_{uuid.uuid4().hex}"


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite key from the row's id and a hash of its text."""
    return F.concat_ws(":", F.col(id_col).cast("string"), F.hex(F.xxhash64(text_col)))


def with_struct_fields(
    df: DataFrame, struct_expr: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing columns with the same names."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct_expr)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so sums are computed in blocks to limit the cost on long arrays.
    """

    def prefix_sums_from_zero(values: Column) -> Column:
        zero = F.array(F.lit(0)).cast("array<long>")
        return F.aggregate(
            values,
            zero,
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def prefix_sums_per_block(values: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1),
            F.greatest(F.size(values), F.lit(1)),
            F.lit(_PREFIX_SUM_BLOCK_SIZE),
        )
        return F.transform(
            block_starts,
            lambda start: prefix_sums_from_zero(
                F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE)
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        def add_block_offsets(block_offsets: Column) -> Column:
            return F.transform(
                blocks,
                lambda sums, i: F.transform(
                    F.slice(sums, 2, _PREFIX_SUM_BLOCK_SIZE),
                    lambda x: x + block_offsets[i],
                ),
            )

        return F.flatten(
            let(
                prefix_sums_from_zero(
                    F.transform(blocks, lambda sums: F.element_at(sums, -1))
                ),
                add_block_offsets,
            )
        )

    return let(let(numbers, prefix_sums_per_block), merge_blocks)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each (`start`, `end`) pair of code point offsets in `spans`.

    `substring` rescans UTF-8 from the start for every span, whereas fixed-width UTF-32 can be sliced directly.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substr(
            utf32,
            (span["start"] * 4 + 1).cast("int"),
            ((span["end"] - span["start"]) * 4).cast("int"),
        )
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )


def merge_overlapping_spans(spans: Column) -> Column:
    """Merge an array of structs with `start` and `end` fields into sorted, non-overlapping intervals.

    Each interval holds the span that opens it (`first`) and the span that closes it (`last`). Starts and ends
    are sorted independently, and a new interval begins wherever a start is at or after the previous end.
    """

    def sort_by_endpoint(span_array: Column, endpoint: str) -> Column:
        return F.sort_array(
            F.transform(
                span_array,
                lambda span: F.struct(span[endpoint].alias("at"), span.alias("span")),
            )
        )

    def build_intervals(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(
                start["at"] >= F.get(ends, i - 1)["at"], F.lit(True)
            ),
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: F.coalesce(
                F.get(starts, i + 1)["at"] >= end["at"], F.lit(True)
            ),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a["span"].alias("first"), b["span"].alias("last")),
        )

    def sort_endpoints(span_array: Column) -> Column:
        return F.struct(
            sort_by_endpoint(span_array, "start").alias("starts"),
            sort_by_endpoint(span_array, "end").alias("ends"),
        )

    return let(let(spans, sort_endpoints), build_intervals)
