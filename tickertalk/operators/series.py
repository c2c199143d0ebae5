"""Operators for price series in long format.

Quotes can arrive at any frequency, so they are processed with aggregations or the `ordering` module. Daily
tables have one row per series and day, so the date range bounds partition size and plain windows are safe.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.numbers import is_finite
from tickertalk.functions.times import day_of, month_of
from tickertalk.operators.fetches import keep_latest
from tickertalk.operators.ordering import with_running_aggregates


def filter_valid_prices(quotes: DataFrame, positive: bool = False) -> DataFrame:
    """Keep rows with a finite `price`. Set `positive` to also require a price above zero, as needed for ratios."""
    finite = quotes.filter(is_finite("price"))
    return finite.filter("price > 0") if positive else finite


def distinct_quotes(quotes: DataFrame, positive: bool = False) -> DataFrame:
    """Return deduplicated quotes that have a valid price."""
    return (
        filter_valid_prices(quotes, positive)
        .select("series", "quoted_at", "price")
        .distinct()
    )


def daily_closes(quotes: DataFrame, positive: bool = False) -> DataFrame:
    """Return the last valid `price` per `series` and `day`."""
    by_day = filter_valid_prices(quotes, positive).groupBy(
        "series", day_of("quoted_at").alias("day")
    )
    return by_day.agg(F.max_by("price", "quoted_at").alias("price"))


def index_closes(index_values: DataFrame) -> DataFrame:
    """Return one `price` per `series` and `day` from parsed index lines, treating later lines as corrections."""
    lines = index_values.selectExpr("series", "day", "value AS price", "line_no")
    return keep_latest(lines, ["series", "day"], "line_no").drop("line_no")


def latest_prices(entries: DataFrame) -> DataFrame:
    """Return the most recently fetched entry per `market`, `asset` and `day`, breaking ties by highest price."""
    latest = entries.groupBy("market", "asset", "day").agg(
        F.max(F.struct("fetched_at", "price")).alias("won")
    )
    return latest.select("market", "asset", "day", "won.price", "won.fetched_at")


def align_series(entries: DataFrame, assets: Sequence[str]) -> DataFrame:
    """Pivot the latest prices of `assets` into `<asset>_price` columns, for each `market` and `day` that has any.

    Deduplicates like `latest_prices` and pivots in a single shuffle. Missing prices are not filled.
    """
    asset = F.col("asset")
    entry = F.struct("fetched_at", "price")
    prices = [
        F.max(F.when(asset == name, entry))["price"].alias(f"{name}_price")
        for name in assets
    ]
    return entries.filter(asset.isin(*assets)).groupBy("market", "day").agg(*prices)


def stack_series(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union named daily tables into one table of `source`, `series`, `day` and `value`."""
    labeled_dfs = (
        daily.select(
            F.lit(source).alias("source"),
            "series",
            "day",
            F.col("price").alias("value"),
        )
        for source, daily in sources.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def series_panels(index_values: DataFrame, panels: DataFrame) -> DataFrame:
    """Join each index value to every distinct `panel` that lists its `bourse`."""
    return index_values.join(panels.select("panel", "bourse").distinct(), "bourse")


def monthly_price_bars(points: DataFrame) -> DataFrame:
    """Compute monthly open, high, low and close (OHLC) bars for each series."""
    return points.groupBy("series", month_of(day_of("quoted_at")).alias("month")).agg(
        F.expr("min_by(price, quoted_at) AS open_price"),
        F.expr("max(price) AS high_price"),
        F.expr("min(price) AS low_price"),
        F.expr("max_by(price, quoted_at) AS close_price"),
        F.expr("count(*) AS points"),
    )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill gaps in positive daily closes, adding `age_days` and the price `rebased` to start at 100."""
    window = Window.partitionBy("series").orderBy("day")
    intervals = closes.withColumns(
        {"next_day": F.lead("day").over(window), "base": F.first("price").over(window)}
    )
    filled = intervals.withColumn(
        "age_days",
        F.expr("explode(sequence(0, coalesce(datediff(next_day, day) - 1, 0)))"),
    )
    return filled.selectExpr(
        "series",
        "day + age_days AS day",
        "price",
        "age_days",
        "100 * price / base AS rebased",
    )


def max_drawdowns(points: DataFrame) -> DataFrame:
    """Compute each series' maximum relative drawdown, with its peak, trough and recovery times.

    Points are grouped by the most recent earlier time the price was at its running maximum. Each group ends
    with the point that regains the peak, so one aggregation yields both the trough and the recovery.
    Prices must be positive.
    """
    negated_time = F.expr("TIMESTAMP_NTZ '1970-01-01' - quoted_at")
    point = F.struct("price", "quoted_at")
    with_peaks = with_running_aggregates(
        points,
        ["series"],
        ["quoted_at"],
        first_at_peak=(F.max, F.struct("price", negated_time, "quoted_at")),
        last_at_peak=(F.max, point),
    ).selectExpr(
        "series",
        "quoted_at",
        "price / greatest(price, last_at_peak.price) AS ratio",
        "price >= last_at_peak.price AS recovers",
        "coalesce(first_at_peak.quoted_at, quoted_at) AS peak_at",
        "coalesce(last_at_peak.quoted_at, quoted_at) AS dip_from",
    )
    drawdowns = with_peaks.groupBy("series", "peak_at", "dip_from").agg(
        F.expr("min(struct(ratio, quoted_at)) AS trough"),
        F.expr("min(quoted_at) FILTER (WHERE recovers) AS recovered_at"),
    )
    max_drawdown = drawdowns.groupBy("series").agg(
        F.expr("min(struct(trough, peak_at, recovered_at)) AS dip")
    )
    return max_drawdown.selectExpr(
        "series",
        "1 - dip.trough.ratio AS drawdown",
        "dip.peak_at",
        "dip.trough.quoted_at AS trough_at",
        "dip.recovered_at",
    )
