"""Savitzky-Golay filtering (Analytical Chemistry 36, 1964) of any number of series of any length.

Series are identified by `keys` and ordered by `time_col`, which must be unique within a series. Values
must be finite. Window frames are row-based, so time gaps are ignored. They are also centred: a smoothed
value depends on later points and must not be used as a forecast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickertalk.operators.ordering import apply_bounded_window

# Relative differences within this tolerance are floating-point noise and are treated as zero.
NOISE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SavgolFilter:
    """Fits a polynomial of degree `order` to every `window` consecutive points and evaluates it at their centre."""

    window: int = 51
    order: int = 3

    def __post_init__(self) -> None:
        if self.order < 0:
            raise ValueError(
                f"the polynomial order must not be negative, got {self.order}"
            )
        if self.window % 2 != 1:
            raise ValueError(
                f"the window must be an odd number of points, got {self.window}"
            )
        if self.window < self.order + 2:
            raise ValueError(
                f"order {self.order} needs a window of at least {self.order + 2}, got {self.window}"
            )

    @property
    def reach(self) -> int:
        """The window half-width: the number of points on each side of the centre."""
        return self.window // 2

    def weights(self, derivative: int = 0, rate: float = 1.0) -> list[float]:
        """Return the filter coefficients for the fit or a derivative, at `rate` samples per unit of time."""
        if not 0 <= derivative <= self.order:
            raise ValueError(
                f"the derivative order must be from 0 to {self.order}, got {derivative}"
            )
        # The fit is linear in the values, so fitting each unit impulse gives that point's weight.
        # Positions are scaled to [-1, 1] to keep long windows well conditioned.
        fits = np.polynomial.polynomial.polyfit(
            np.linspace(-1, 1, self.window), np.eye(self.window), self.order
        )
        return (
            fits[derivative]
            * math.factorial(derivative)
            * (rate / self.reach) ** derivative
        ).tolist()

    def with_frame(
        self, df: DataFrame, series_window: WindowSpec, value_col: str
    ) -> DataFrame:
        """Add `_frame`, the `window` values around each point; null if the series has at most `reach` points.

        Edges are padded using the absolute difference between the mirrored point and the endpoint, which is
        subtracted from the first value and added to the last. A frame that overlaps an edge already contains
        every point needed for padding, so the rest of the series is not required.
        """
        with_neighbours = df.withColumns(
            {
                "_near": F.collect_list(value_col).over(
                    series_window.rowsBetween(-self.reach, self.reach)
                ),
                "_lead_in": F.greatest(
                    self.reach + 1 - F.row_number().over(series_window), F.lit(0)
                ),
            }
        )
        frame_sql = f"""
            CASE WHEN size(_near) = {self.window} THEN _near
                 WHEN size(_near) > {self.reach} THEN concat(
                     transform(reverse(slice(_near, 2, _lead_in)), y -> _near[0] - abs(y - _near[0])),
                     _near,
                     transform(
                         slice(reverse(_near), 2, {self.window} - _lead_in - size(_near)),
                         y -> element_at(_near, -1) + abs(y - element_at(_near, -1))))
            END"""
        return with_neighbours.withColumn("_frame", F.expr(frame_sql)).drop(
            "_near", "_lead_in"
        )

    def with_smoothed(
        self, df: DataFrame, series_window: WindowSpec, value_col: str
    ) -> DataFrame:
        """Add `smoothed`, using `reach` preceding and following rows within `series_window`."""
        framed = self.with_frame(df, series_window, value_col)
        return framed.withColumn("smoothed", _weighted_frame_sum(self.weights())).drop(
            "_frame"
        )


DEFAULT_FILTER = SavgolFilter()


def savgol_smooth(
    points: DataFrame,
    savgol: SavgolFilter = DEFAULT_FILTER,
    keys: Sequence[str] = ("series",),
    time_col: str = "quoted_at",
    value_col: str = "price",
) -> DataFrame:
    """Add the `smoothed` value to every point."""

    def smooth(block: DataFrame, series_window: WindowSpec) -> DataFrame:
        return savgol.with_smoothed(block, series_window, value_col)

    return apply_bounded_window(
        points, keys, time_col, smooth, before=savgol.reach, after=savgol.reach
    )


def savgol_derivative(
    points: DataFrame,
    savgol: SavgolFilter = DEFAULT_FILTER,
    derivative: int = 1,
    rate: float = 1.0,
    keys: Sequence[str] = ("series",),
    time_col: str = "quoted_at",
    value_col: str = "price",
) -> DataFrame:
    """Add the fitted polynomial's `derivative` to every point. It is exactly 0 where the series is flat."""
    estimate = _weighted_frame_sum(savgol.weights(derivative, rate))
    noise_floor = F.expr("greatest(array_max(_frame), -array_min(_frame))") * (
        NOISE_TOLERANCE * abs(rate) ** derivative
    )
    denoised = F.when(F.abs("derivative") <= noise_floor, 0.0).otherwise(
        F.col("derivative")
    )

    def differentiate(block: DataFrame, series_window: WindowSpec) -> DataFrame:
        framed = savgol.with_frame(block, series_window, value_col)
        return (
            framed.withColumn("derivative", estimate)
            .withColumn("derivative", denoised)
            .drop("_frame")
        )

    return apply_bounded_window(
        points, keys, time_col, differentiate, before=savgol.reach, after=savgol.reach
    )


def pad_series(
    points: DataFrame,
    savgol: SavgolFilter = DEFAULT_FILTER,
    keys: Sequence[str] = ("series",),
    time_col: str = "quoted_at",
    value_col: str = "price",
) -> DataFrame:
    """Return the padded series used by the filter, for inspecting its edge handling.

    Original points have `step` 0. The first point is repeated with steps from `-reach` to -1, and the last
    with steps from 1 to `reach`, each with the padding value for that offset.
    """
    reach = savgol.reach

    def pad(block: DataFrame, series_window: WindowSpec) -> DataFrame:
        framed = savgol.with_frame(block, series_window, value_col)
        has_frame = F.col("_frame").isNotNull()
        first_step = F.when(
            has_frame & F.lag(value_col).over(series_window).isNull(), -reach
        ).otherwise(0)
        last_step = F.when(
            has_frame & F.lead(value_col).over(series_window).isNull(), reach
        ).otherwise(0)
        steps = framed.withColumn("step", F.sequence(first_step, last_step)).withColumn(
            "step", F.explode("step")
        )
        return steps.withColumn(
            value_col, F.coalesce(F.expr(f"_frame[{reach} + step]"), value_col)
        ).drop("_frame")

    return apply_bounded_window(points, keys, time_col, pad, before=reach, after=reach)


def _weighted_frame_sum(weights: Sequence[float]) -> Column:
    """Build the weighted sum of `_frame`, unrolled for codegen and added pairwise for a shallow expression tree."""
    terms = [f"_frame[{index}] * {weight!r}D" for index, weight in enumerate(weights)]
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    return F.expr(terms[0])
