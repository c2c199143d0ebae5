"""Jobs over saved price downloads and stock-index files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.operators.series import align_series, latest_prices, series_panels
from tickertalk.operators.smoothing import DEFAULT_FILTER, SavgolFilter
from tickertalk.operators.trends import market_trends
from tickertalk.sinks.formats import write_trend_dates
from tickertalk.sinks.runs import Run
from tickertalk.sources.downloads import COIN, GOLD, parse_downloads, price_entries
from tickertalk.sources.indices import parse_index_lines
from tickertalk.workspace import materialize


def price_trends(
    downloads: DataFrame,
    output: str | None = None,
    savgol: SavgolFilter = DEFAULT_FILTER,
    invert: bool = False,
) -> DataFrame:
    """Write `days`: for each market, the days on which the smoothed coin price goes up and goes down."""
    with Run(downloads.sparkSession, output) as run:
        coin = run.accept(
            parse_downloads(downloads.filter(F.col("asset") == COIN)).read_once()
        )
        closes = latest_prices(price_entries(coin)).select("market", "day", "price")
        trend = materialize(market_trends(closes, savgol, invert))
        run.write("days", trend, write_trend_dates, keys=["market"])
        return trend


def asset_comparison(downloads: DataFrame, output: str | None = None) -> DataFrame:
    """Write `comparison`: each market's coin and gold prices on one date axis."""
    with Run(downloads.sparkSession, output) as run:
        entries = price_entries(run.accept(parse_downloads(downloads).read_once()))
        return run.store(
            "comparison", align_series(entries, [COIN, GOLD]).orderBy("market", "day")
        )


def index_comparison(
    lines: DataFrame, panels: DataFrame, output: str | None = None
) -> DataFrame:
    """Write `panels`: one folder per panel with the values of its bourses' indices, in series and day order."""
    with Run(lines.sparkSession, output) as run:
        values = series_panels(run.accept(parse_index_lines(lines).read_once()), panels)
        # The line number lets the sort divide even a day that is repeated without end.
        in_order = values.orderBy("panel", "series", "day", "line_no").select(
            "panel", "series", "day", "value"
        )
        return run.store("panels", in_order, folder_by=["panel"])
