"""Daily returns, with correlation and regression against a benchmark.

All inputs have at most one `price` per series and `day`, so window partitions are bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.functions.numbers import pearson, pearson_over, has_multiple_values
from tickertalk.operators.joins import join_by_day
from tickertalk.operators.series import filter_valid_prices


def daily_returns(closes: DataFrame) -> DataFrame:
    """Return each `day` and its relative `change` from the previous calendar day, where both prices are positive."""
    prices = filter_valid_prices(closes, positive=True)
    prev_prices = prices.selectExpr("day + 1 AS day", "price AS price_before")
    return join_by_day(prices, prev_prices).selectExpr(
        "day", "price / price_before - 1 AS change"
    )


def paired_returns(closes: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Compute series (`own`) and `benchmark` returns between successive days on which both have a positive price."""
    benchmark_prices = filter_valid_prices(benchmark, positive=True).selectExpr(
        "day", "price AS benchmark"
    )
    aligned = join_by_day(
        filter_valid_prices(closes, positive=True).selectExpr(
            "series", "day", "price AS own"
        ),
        benchmark_prices,
    )
    window = Window.partitionBy("series").orderBy("day")
    returns = aligned.withColumns(
        {
            name: F.col(name) / F.lag(name).over(window) - 1
            for name in ("own", "benchmark")
        }
    )
    return returns.filter("own IS NOT NULL").select("series", "day", "own", "benchmark")


def loss_overlap(returns: DataFrame) -> DataFrame:
    """Count each series' `paired_returns` by which returns are negative, and compute their correlation."""
    return returns.groupBy("series").agg(
        F.expr("count(*) AS steps"),
        F.expr("count_if(own < 0 AND benchmark < 0) AS both_lose"),
        F.expr("count_if(own < 0 AND benchmark >= 0) AS only_index"),
        F.expr("count_if(own >= 0 AND benchmark < 0) AS only_coin"),
        F.expr("count_if(own >= 0 AND benchmark >= 0) AS neither"),
        pearson("own", "benchmark").alias("correlation"),
    )


def rolling_correlation(returns: DataFrame, window_size: int = 30) -> DataFrame:
    """Compute the correlation over each series' trailing `window_size` `paired_returns`, omitting partial windows."""
    window = Window.partitionBy("series").orderBy("day")
    correlation = pearson_over(
        "own", "benchmark", window.rowsBetween(1 - window_size, 0)
    )
    with_correlation = returns.withColumns(
        {"correlation": correlation, "seen": F.row_number().over(window)}
    )
    return with_correlation.filter(F.col("seen") >= window_size).select(
        "series", "day", "correlation"
    )


def regress_on_benchmark(returns: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit an OLS regression of each series' returns on the benchmark's, unless the benchmark returns are constant."""
    regressions = returns.groupBy("series").agg(
        F.expr("count(*) AS pairs"),
        F.expr("regr_intercept(own, benchmark) AS alpha"),
        F.expr("regr_slope(own, benchmark) AS beta"),
        F.pow(pearson("own", "benchmark"), 2).alias("r_squared"),
        has_multiple_values("benchmark").alias("solvable"),
    )
    return regressions.filter(F.col("solvable") & (F.col("pairs") >= min_pairs)).drop(
        "solvable"
    )
