"""Strict parsing of a single CSV record or JSON document in a string column.

Spark's built-in parsers are permissive: they close unterminated quotes and ignore trailing content
after a JSON value. Such records would be counted with incorrect fields, so these parsers return null.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName, as_column
from tickertalk.functions.numbers import full_match_or_null

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'

# Lift the parser's default limits: 1,000 nesting levels, 1,000 digits per number and 20 million characters per string.
NO_JSON_LIMITS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_JSON = {
    **NO_JSON_LIMITS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated per process so that input cannot forge it. It never appears in the output.
_SENTINEL = secrets.token_hex(16)


def parse_csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into fields, or return null if malformed. Embedded quotes stay escaped: see `csv_text`."""
    record = as_column(record)
    is_simple = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    regex_fields = F.regexp_extract_all(
        F.concat(full_match_or_null(record, _RECORD), F.lit(",")), F.lit(_NEXT_FIELD), 1
    )
    return F.when(is_simple, F.split(record, ",")).otherwise(regex_fields)


def csv_text(field: ColumnOrName) -> Column:
    """Unescape doubled quotes in a field returned by `parse_csv_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Return whether a line is a valid record prefix that ends inside a quoted field."""
    return F.rlike(line, F.lit(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'))


def ends_record(line: ColumnOrName) -> Column:
    """Return whether a line is a complete, well-formed record, allowing a trailing carriage return."""
    return F.rlike(line, F.lit(rf"\A{_RECORD}\r?\z"))


def count_separators(line: ColumnOrName) -> Column:
    """Count the commas outside quotes in a line. The last quoted field may be unterminated."""
    return F.regexp_count(F.regexp_replace(line, '"[^"]*+"?', ""), F.lit(","))


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse the fields in `schema`, returning null unless the entire text is one valid JSON object.

    A value that does not match its declared type also makes the result null. If one invalid field
    should not reject the whole document, declare it as a string and cast it afterwards.
    """
    # Parse the text as the middle element of a three-element array. The input cannot escape the array and
    # forge the outer elements, because they contain the random sentinel.
    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    envelope = F.concat(
        F.lit(f'{{"found":[{sentinel_json},'),
        as_column(text),
        F.lit(f",{sentinel_json}]}}"),
    )
    parsed = F.from_json(
        envelope,
        f"found array<struct<{schema}, _seal string>>, corrupt string",
        _STRICT_JSON,
    )

    def extract_payload(result: Column) -> Column:
        sentinels = result["found"]["_seal"]
        is_intact = (
            (F.size(sentinels) == 3)
            & (F.get(sentinels, 0) == _SENTINEL)
            & (F.get(sentinels, 2) == _SENTINEL)
        )
        return F.when(
            is_intact & result["corrupt"].isNull(),
            F.get(result["found"], 1).dropFields("_seal"),
        )

    return F.get(F.transform(F.array(parsed), extract_payload), 0)


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse a JSON boolean literal: `true` or `false`."""
    return full_match_or_null(text, "true|false").try_cast("boolean")


def format_pair(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Format two integers as `[1,2]`."""
    return F.format_string("[%d,%d]", first, second)
