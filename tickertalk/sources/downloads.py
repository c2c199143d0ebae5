"""Parsers for saved price downloads, which have one JSON `body` per `market`, `asset` and `fetched_at`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import evaluate_once
from tickertalk.functions.numbers import parse_number
from tickertalk.functions.records import parse_json_object
from tickertalk.functions.times import parse_day
from tickertalk.sources.parsed import ParseResult

COIN = "coin"
GOLD = "gold"

PRICE_MAP_SCHEMA = "bpi map<string, string>"
PRICE_ROWS_SCHEMA = "dataset struct<data array<array<string>>>"
# Fallback schema that reads each row as a JSON string, so one malformed row does not discard the others.
UNEVEN_ROWS_SCHEMA = "dataset struct<data array<string>>"
GOLD_PRICE_POSITION = 6


def parse_downloads(
    downloads: DataFrame, gold_position: int = GOLD_PRICE_POSITION
) -> ParseResult:
    """Parse coin and gold downloads into `entries`, rejecting rows with an unknown `asset` or a malformed `body`."""
    asset = F.col("asset")
    entries = F.when(asset == COIN, _parse_price_map("body")).when(
        asset == GOLD, _parse_price_rows("body", gold_position)
    )
    parsed_df = downloads.withColumn("entries", evaluate_once(entries))
    reason = F.when(~asset.isin(COIN, GOLD), "asset").when(F.isnull("entries"), "body")
    return ParseResult(
        parsed_df,
        reason,
        ["market", "asset", "fetched_at", "entries"],
        raw=downloads.columns,
    )


def price_entries(parsed_downloads: DataFrame) -> DataFrame:
    """Return one row per entry with a valid `day`. A null `price` is kept because it retracts an earlier value."""
    return parsed_downloads.select(
        "market", "asset", "fetched_at", F.inline("entries")
    ).filter("day IS NOT NULL")


def _parse_price_map(body_col: str) -> Column:
    """Parse entries from JSON like `{"bpi": {"2016-03-04": 1.5}}`, or return null if malformed."""
    pairs = F.map_entries(parse_json_object(body_col, PRICE_MAP_SCHEMA)["bpi"])
    return F.transform(pairs, lambda pair: _parse_entry(pair["key"], pair["value"]))


def _parse_price_rows(body_col: str, price_position: int) -> Column:
    """Parse entries from JSON like `{"dataset": {"data": [["2016-03-04", 1, ...]]}}`, or return null if malformed."""
    raw_rows = parse_json_object(body_col, UNEVEN_ROWS_SCHEMA)["dataset"]["data"]
    fallback_rows = F.transform(
        raw_rows, lambda row_json: F.from_json(row_json, "array<string>")
    )
    rows = F.coalesce(
        parse_json_object(body_col, PRICE_ROWS_SCHEMA)["dataset"]["data"], fallback_rows
    )
    return F.transform(
        rows, lambda row: _parse_entry(F.get(row, 0), F.get(row, price_position))
    )


def _parse_entry(day: Column, price: Column) -> Column:
    return F.struct(parse_day(day).alias("day"), parse_number(price).alias("price"))
