"""Parser for stock index CSV files. Column names vary by publisher, so columns are read by position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import evaluate_once
from tickertalk.functions.numbers import parse_decimal
from tickertalk.functions.records import parse_csv_fields
from tickertalk.functions.times import parse_day
from tickertalk.sources.parsed import ParseResult


def parse_index_lines(
    lines: DataFrame, day_position: int = 0, value_position: int = 7
) -> ParseResult:
    """Parse `day` and `value` from each line after the header, keeping `series`, `bourse` and `line_no`."""
    parsed_df = lines.filter("line_no > 1").withColumn(
        "fields", evaluate_once(parse_csv_fields("line"))
    )
    day = parse_day(F.get("fields", day_position))
    value = parse_decimal(F.get("fields", value_position))
    reason = (
        F.when(F.get("fields", max(day_position, value_position)).isNull(), "fields")
        .when(day.isNull(), "day")
        .when(value.isNull(), "value")
    )
    typed_cols = ["series", "bourse", "line_no", day.alias("day"), value.alias("value")]
    return ParseResult(parsed_df, reason, typed_cols, raw=lines.columns)
