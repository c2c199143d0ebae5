"""Parser for text lines whose first ten characters are a date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.times import parse_day
from tickertalk.sources.parsed import ParseResult


def parse_dated_text(lines: DataFrame) -> ParseResult:
    """Split each `line` into `day` and `text`. Any separator after the date remains part of `text`."""
    day = parse_day(F.substring("line", 1, 10))
    typed_cols = [day.alias("day"), F.substr("line", F.lit(11)).alias("text")]
    return ParseResult(
        lines, F.when(day.isNull(), "day"), typed_cols, raw=lines.columns
    )
