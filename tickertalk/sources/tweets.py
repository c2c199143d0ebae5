"""Parser for tweet CSV files from a search scraper, with ten columns and one tweet per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import evaluate_once
from tickertalk.functions.numbers import parse_integer
from tickertalk.functions.records import parse_csv_fields, csv_text
from tickertalk.functions.times import parse_tweet_time
from tickertalk.sources.parsed import ParseResult

# The header line of every file, and the markers for a missing value.
HEADER = "username,date,retweets,favorites,text,geo,mentions,hashtags,id,permalink"
MISSING = ("N/A", "")

# CSV field name -> output column name, for fields that are renamed.
COLUMN_NAMES = {"date": "posted_at", "id": "tweet_id"}

_PARSERS = {
    "date": parse_tweet_time,
    "retweets": parse_integer,
    "favorites": parse_integer,
    "id": parse_integer,
}


def parse_tweets(lines: DataFrame, required: Sequence[str] = ()) -> ParseResult:
    """Parse each `line` into typed columns, keeping other columns (e.g. file and line number) as source metadata.

    Headers are skipped at any position, since files are often concatenated. The rejection reason is
    `fields` if a line does not have exactly ten well-formed fields. Otherwise, it is the name of the
    first field that is unparseable, or is `required` but missing.
    """
    field_names = HEADER.split(",")
    parsed_df = lines.filter(F.col("line") != HEADER).withColumn(
        "fields", evaluate_once(parse_csv_fields("line"))
    )

    reason = F.when(~F.size("fields").eqNullSafe(len(field_names)), "fields")
    typed_cols = [name for name in lines.columns if name != "line"]
    for position, name in enumerate(field_names):
        field = F.get("fields", position)
        is_present = ~field.isin(*MISSING)
        if name in required:
            reason = reason.when(~is_present, name)
        if name in _PARSERS:
            value = _PARSERS[name](field)
            reason = reason.when(is_present & value.isNull(), name)
        else:
            value = F.when(is_present, csv_text(field))
        typed_cols.append(value.alias(COLUMN_NAMES.get(name, name)))
    return ParseResult(parsed_df, reason, typed_cols, raw=lines.columns)
