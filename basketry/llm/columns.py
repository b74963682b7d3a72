"""Column expressions for text offsets and spans that scale near-linearly with text length."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    sequence,
    struct,
    substring,
    transform,
    zeroifnull,
)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(F.array(value), func)[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in log n passes; appending to an array would take n."""

    def scan_step(sums: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - offset)))

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(array_size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_step)

    return bind(numbers.cast("array<int>"), scan)


def span(start: Column, end: Column) -> Column:
    """Build a span of code point offsets from ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.alias("start"), end.alias("end"))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substring for each span.

    ``substring`` scans UTF-8 from the start on every call, so the text is sliced as UTF-32 instead.
    A byte order mark is prepended to each slice because the decoder strips one leading BOM.
    """

    def extract(utf32: Column, bounds: Column) -> Column:
        chunk = substring(
            utf32, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

    return bind(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda x: extract(utf32, x)),
    )
