"""Trend detection: label series with a `weight` of 1, -1 or 0 and a `direction` of up, down or flat."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertalk.operators.joins import join_by_day
from tickertalk.operators.ordering import (
    calendar_window,
    apply_bounded_window,
    with_lead,
    with_lag,
)
from tickertalk.operators.series import filter_valid_prices
from tickertalk.operators.smoothing import DEFAULT_FILTER, NOISE_TOLERANCE, SavgolFilter
from tickertalk.workspace import materialize


def with_direction(df: DataFrame) -> DataFrame:
    """Add a `direction` label derived from each row's `weight`."""
    return df.withColumn(
        "direction",
        F.expr("CASE weight WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END"),
    )


def trend_direction(
    points: DataFrame,
    keys: Sequence[str] = ("series",),
    time_col: str = "quoted_at",
    value_col: str = "price",
    tolerance: float = 0.0,
) -> DataFrame:
    """Label each point's change from the previous one. First points and relative changes within `tolerance` are flat."""
    lagged = with_lag(points, keys, time_col, _previous=value_col)
    return with_direction(
        lagged.withColumn("weight", _change_sign(value_col, tolerance)).drop(
            "_previous"
        )
    )


def smoothed_trend(
    points: DataFrame,
    savgol: SavgolFilter = DEFAULT_FILTER,
    keys: Sequence[str] = ("series",),
    time_col: str = "quoted_at",
) -> DataFrame:
    """Add the `smoothed` price and its trend labels to series of any length, in a single pass."""

    def add_weight(block: DataFrame, series_window: WindowSpec) -> DataFrame:
        return _with_smoothed_trend_weight(block, series_window, savgol)

    return with_direction(
        apply_bounded_window(
            points,
            keys,
            time_col,
            add_weight,
            before=savgol.reach + 1,
            after=savgol.reach,
        )
    )


def daily_trend(closes: DataFrame, savgol: SavgolFilter = DEFAULT_FILTER) -> DataFrame:
    """Compute the `smoothed_trend` of a single asset with one `price` per `day`, which fits in one window partition."""
    return with_direction(
        _with_smoothed_trend_weight(
            filter_valid_prices(closes), calendar_window(), savgol
        )
    )


def market_trends(
    closes: DataFrame, savgol: SavgolFilter = DEFAULT_FILTER, invert: bool = False
) -> DataFrame:
    """Compute the `daily_trend` of every `market`; `invert` swaps up and down.

    The date range bounds each market's row count, so a window partitioned by market is safe and avoids a global sort.
    """
    trend = _with_smoothed_trend_weight(
        filter_valid_prices(closes), Window.partitionBy("market").orderBy("day"), savgol
    )
    return with_direction(
        trend.withColumn("weight", F.negative("weight")) if invert else trend
    )


def attach_trend(df: DataFrame, trend: DataFrame) -> DataFrame:
    """Add the trend `weight` for each row's `day`, defaulting to 0 for days missing from `trend`."""
    return join_by_day(df, trend.select("day", "weight"), "left").fillna(0, ["weight"])


def trend_runs(points: DataFrame, savgol: SavgolFilter = DEFAULT_FILTER) -> DataFrame:
    """Find each series' runs of consecutive points with the same smoothed direction.

    Only the boundary points of each run are kept and paired, so a long run is never collected into
    a single partition.
    """

    def flag_boundaries(block: DataFrame, series_window: WindowSpec) -> DataFrame:
        point = F.struct(F.col("_position").alias("position"), "quoted_at", "price")
        return _with_smoothed_trend_weight(block, series_window, savgol).withColumns(
            {
                "point": point,
                "opens": ~F.equal_null("weight", F.lag("weight").over(series_window)),
                "closes": ~F.equal_null("weight", F.lead("weight").over(series_window)),
            }
        )

    reach = savgol.reach
    flagged = apply_bounded_window(
        points,
        ["series"],
        "quoted_at",
        flag_boundaries,
        before=reach + 2,
        after=reach + 1,
    )
    boundaries = flagged.filter("opens OR closes").select(
        "series", "quoted_at", "weight", "point", "opens", "closes"
    )
    # Checkpoint the boundaries so that sampling for the second sort does not recompute the smoothing filter.
    runs = with_lead(
        materialize(boundaries), ["series"], "quoted_at", next_end="point"
    ).filter("opens")
    return with_direction(
        runs.withColumn("last", F.expr("if(closes, point, next_end)"))
    ).selectExpr(
        "series",
        "point.quoted_at AS first_at",
        "last.quoted_at AS last_at",
        "direction",
        "last.position - point.position + 1 AS points",
        "point.price AS first_price",
        "last.price AS last_price",
    )


def _with_smoothed_trend_weight(
    df: DataFrame, series_window: WindowSpec, savgol: SavgolFilter
) -> DataFrame:
    lagged = savgol.with_smoothed(df, series_window, "price").withColumn(
        "_previous", F.lag("smoothed").over(series_window)
    )
    return lagged.withColumn("weight", _change_sign("smoothed", NOISE_TOLERANCE)).drop(
        "_previous"
    )


def _change_sign(value_col: str, tolerance: float) -> Column:
    change = F.col(value_col) - F.col("_previous")
    return F.when(
        F.abs(change) > F.abs("_previous") * tolerance, F.signum(change).cast("int")
    ).otherwise(0)
