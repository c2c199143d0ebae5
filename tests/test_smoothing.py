import numpy as np
import pytest

from tests.support import create_df
from tickertalk.operators.smoothing import (
    SavgolFilter,
    pad_series,
    savgol_derivative,
    savgol_smooth,
)
from tickertalk.operators.trends import market_trends, smoothed_trend, trend_direction

SHORT_FILTER = SavgolFilter(window=5, order=2)


def series(spark, prices):
    return create_df(
        spark,
        "series string, quoted_at int, price double",
        [("s", i, float(price)) for i, price in enumerate(prices)],
    )


def column(df, name):
    return [row[name] for row in df.orderBy("quoted_at").collect()]


def test_default_weights_match_closed_form():
    assert SavgolFilter().weights() == pytest.approx(
        [(1949 - 5 * k * k) / 44149 for k in range(-25, 26)], abs=1e-15
    )


@pytest.mark.parametrize(
    ("window", "order"), [(4, 2), (5, -1), (5, 4), (-5, 0), (1, 0)]
)
def test_invalid_filter_parameters_raise(window, order):
    with pytest.raises(ValueError):
        SavgolFilter(window, order)


@pytest.mark.parametrize("derivative", [-1, 3])
def test_invalid_derivative_order_raises(spark, derivative):
    with pytest.raises(ValueError):
        savgol_derivative(series(spark, [1]), SHORT_FILTER, derivative)


def test_padding_smoothing_and_derivative_match_known_values(spark):
    df = series(spark, [2, 5, 3, 8, 6])
    assert [
        row.price
        for row in pad_series(df, SHORT_FILTER).orderBy("quoted_at", "step").collect()
    ] == [1, -1, 2, 5, 3, 8, 6, 8, 9]
    assert column(savgol_smooth(df, SHORT_FILTER), "smoothed") == pytest.approx(
        np.array([70, 124, 183, 205, 258]) / 35
    )
    assert column(savgol_derivative(df, SHORT_FILTER), "derivative") == pytest.approx(
        [1.0, 1.9, 1.1, 0.9, 1.2]
    )


def test_smoothing_requires_series_longer_than_half_window(spark):
    assert column(savgol_smooth(series(spark, [1, 2]), SHORT_FILTER), "smoothed") == [
        None,
        None,
    ]
    assert column(
        savgol_smooth(series(spark, [1, 2, 3]), SHORT_FILTER), "smoothed"
    ) == pytest.approx([1, 2, 3])


@pytest.mark.usefixtures("fragmented")
@pytest.mark.parametrize("savgol", [SavgolFilter(), SavgolFilter(401, 5)])
def test_reproduces_cubic_and_second_derivative_across_blocks(spark, savgol):
    x = np.arange(500.0)
    df = series(spark, x**3 / 100 - 2 * x**2 + 5)
    interior = slice(savgol.reach, -savgol.reach)
    assert column(savgol_smooth(df, savgol), "smoothed")[interior] == pytest.approx(
        column(df, "price")[interior]
    )
    second_derivative = column(
        savgol_derivative(df, savgol, derivative=2, rate=10), "derivative"
    )
    assert second_derivative[interior] == pytest.approx(
        (6 * x / 100 - 4)[interior] * 100
    )


def test_constant_series_stays_flat_despite_floating_point_error(spark):
    flat_df = series(spark, [0.1] * 80)
    assert set(column(savgol_derivative(flat_df), "derivative")) == {0.0}
    assert set(column(smoothed_trend(flat_df), "direction")) == {"flat"}


def test_trend_direction_and_inversion(spark):
    assert column(trend_direction(series(spark, [1, 2, 2, 1])), "weight") == [
        0,
        1,
        0,
        -1,
    ]
    assert column(
        trend_direction(series(spark, [100, 101, 110]), tolerance=0.05), "weight"
    ) == [0, 0, 1]
    rising_df = series(spark, [1, 2, 3])
    assert column(smoothed_trend(rising_df, SHORT_FILTER), "direction") == [
        "flat",
        "up",
        "up",
    ]
    inverted_df = market_trends(
        rising_df.toDF("market", "day", "price"), SHORT_FILTER, invert=True
    )
    assert [row.direction for row in inverted_df.orderBy("day").collect()] == [
        "flat",
        "down",
        "down",
    ]
