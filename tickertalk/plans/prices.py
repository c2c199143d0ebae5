"""Queries over price downloads, stock indices and quote series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.jobs import histories, prices
from tickertalk.operators import returns, series, smoothing, trends
from tickertalk.operators.fetches import split_by_fetch_time
from tickertalk.operators.smoothing import SavgolFilter
from tickertalk.sources.downloads import COIN, GOLD, parse_downloads, price_entries
from tickertalk.sources.indices import parse_index_lines
from tickertalk.sources.tables import Tables
from tickertalk.workspace import create_scratch_folder


def read_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price entries from the coin downloads, including revised entries."""
    return _read_price_entries(Tables(spark, data_dir), COIN)


def read_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all price entries from the gold downloads, including revised entries."""
    return _read_price_entries(Tables(spark, data_dir), GOLD)


def read_index_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and closing value from each valid line of the stock index files."""
    return parse_index_lines(Tables(spark, data_dir).read("index_lines")).good


def price_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Smooth each market's downloaded coin prices and label each day's trend direction."""
    return prices.price_trends(Tables(spark, data_dir).read("price_files"), output)


def asset_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align each market's downloaded coin and gold prices by date."""
    return prices.asset_comparison(Tables(spark, data_dir).read("price_files"), output)


def index_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign stock index values to the comparison panels for their exchanges."""
    tables = Tables(spark, data_dir)
    return prices.index_comparison(tables.read("index_lines"), tables.panels(), output)


def price_history_load(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge all downloads into the price history in batches and return the stored history."""
    output_dir = output or create_scratch_folder(spark)
    for batch in split_by_fetch_time(
        Tables(spark, data_dir).read("price_files"), batches
    ):
        histories.merge_price_downloads(batch, output_dir)
    return histories.price_history(spark, output_dir)


def pad_series(spark: SparkSession, data_dir: str, window: int = 51) -> DataFrame:
    """Pad both ends of each quote series with the synthetic values used for smoothing."""
    return smoothing.pad_series(_points(spark, data_dir), SavgolFilter(window, order=0))


def savgol_smooth(
    spark: SparkSession, data_dir: str, window: int = 51, order: int = 3
) -> DataFrame:
    """Smooth each quote series with a Savitzky-Golay filter."""
    return smoothing.savgol_smooth(
        _points(spark, data_dir), SavgolFilter(window, order)
    )


def savgol_derivative(
    spark: SparkSession,
    data_dir: str,
    window: int = 51,
    order: int = 3,
    derivative: int = 1,
    rate: float = 1.0,
) -> DataFrame:
    """Compute the momentum of each quote series as the derivative of its Savitzky-Golay fit."""
    quotes = _points(spark, data_dir)
    return smoothing.savgol_derivative(
        quotes, SavgolFilter(window, order), derivative, rate
    ).drop("price")


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each quote as up, down or flat relative to the previous quote."""
    return trends.trend_direction(_points(spark, data_dir))


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each smoothed series into rising, falling and flat runs."""
    return trends.trend_runs(_points(spark, data_dir))


def stack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stock indices, quote series and the coin benchmark into one long-format daily table."""
    tables = Tables(spark, data_dir)
    return series.stack_series(
        {
            "index": _read_index_closes(tables),
            "quotes": series.daily_closes(tables.read("price_quotes")),
            "benchmark": series.filter_valid_prices(tables.closes()).withColumn(
                "series", F.lit(COIN)
            ),
        }
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly open, high, low and close (OHLC) bars for each quote series."""
    return series.monthly_price_bars(_points(spark, data_dir))


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each quote series over a full daily calendar and rebase it to 100."""
    return series.forward_fill_closes(
        series.daily_closes(Tables(spark, data_dir).read("price_quotes"), positive=True)
    )


def series_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum drawdown and subsequent recovery of each quote series."""
    return series.max_drawdowns(_points(spark, data_dir, positive=True))


def index_loss_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each stock index's negative returns and the coin's."""
    tables = Tables(spark, data_dir)
    return returns.loss_overlap(
        returns.paired_returns(_read_index_closes(tables), tables.closes())
    )


def rolling_coin_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling return correlation of each quote series with the coin over their last 30 shared days."""
    return returns.rolling_correlation(_coin_paired_returns(Tables(spark, data_dir)))


def return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the daily returns of each quote series on the coin's to get alpha, beta and goodness of fit."""
    return returns.regress_on_benchmark(_coin_paired_returns(Tables(spark, data_dir)))


def _read_price_entries(tables: Tables, asset: str) -> DataFrame:
    return price_entries(
        parse_downloads(tables.read("price_files").filter(F.col("asset") == asset)).good
    )


def _points(spark: SparkSession, data_dir: str, positive: bool = False) -> DataFrame:
    return series.distinct_quotes(
        Tables(spark, data_dir).read("price_quotes"), positive
    )


def _read_index_closes(tables: Tables) -> DataFrame:
    return series.index_closes(parse_index_lines(tables.read("index_lines")).good)


def _coin_paired_returns(tables: Tables) -> DataFrame:
    return returns.paired_returns(
        series.daily_closes(tables.read("price_quotes"), positive=True), tables.closes()
    )
