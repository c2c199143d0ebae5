"""Parser for sanitized post CSV files, which use the harvested schema with a link domain and a formatted timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import evaluate_once
from tickertalk.functions.numbers import parse_integer
from tickertalk.functions.records import parse_csv_fields, csv_text, parse_boolean
from tickertalk.functions.times import parse_post_time
from tickertalk.sources.parsed import ParseResult

# The columns of a sanitized file, in order.
SANITIZED_COLUMNS = (
    "id,title,author,text,created,likes,ups,downs,score,url,domain,thumbnail,fullname,gilded,"
    "num_comments,num_reports,over_18,sub"
).split(",")

_MEASURES = ("ups", "downs", "score", "num_comments")
_PARSERS = {
    "created": parse_post_time,
    **dict.fromkeys([*_MEASURES, "gilded", "num_reports"], parse_integer),
    **dict.fromkeys(["likes", "over_18"], lambda text: parse_boolean(F.lower(text))),
}


def parse_post_records(
    records: DataFrame, field_names: Sequence[str] = SANITIZED_COLUMNS
) -> ParseResult:
    """Parse `record_text` into typed columns, skipping the header (`record_no` 1). `field_names` is in file order.

    Rejection reasons, in order of precedence: `fields` for malformed CSV or a wrong field count, `measure`
    for a non-integer measure, and `created` for an invalid timestamp. Other unparseable values become null.
    """
    parsed_df = records.filter("record_no != 1").withColumn(
        "fields", evaluate_once(parse_csv_fields("record_text"))
    )
    values = {
        name: _PARSERS.get(name, csv_text)(F.get("fields", position))
        for position, name in enumerate(field_names)
    }

    reason = F.when(~F.size("fields").eqNullSafe(len(values)), "fields")
    for name in _MEASURES:
        reason = reason.when(values[name].isNull(), "measure")
    reason = reason.when(values["created"].isNull(), "created")

    typed_cols = [
        value.alias("post_id" if name == "id" else name)
        for name, value in values.items()
    ]
    return ParseResult(
        parsed_df, reason, ["file_name", "record_no", *typed_cols], raw=records.columns
    )
