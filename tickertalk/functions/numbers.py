"""Strict number parsing, and aggregates with defined results on missing or constant input."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName, as_column

INTEGER = r"-?[0-9]+"
DECIMAL = rf"{INTEGER}(?:\.[0-9]+)?"
SCIENTIFIC = rf"{DECIMAL}(?:[eE][+-]?[0-9]+)?"


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches `pattern`, otherwise null. Spark's casts alone are too permissive."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional leading '-' as a 64-bit integer."""
    return full_match_or_null(text, INTEGER).try_cast("bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse an integer, optionally followed by '.' and digits, as a double."""
    return full_match_or_null(text, DECIMAL).try_cast("double")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a JSON-style number with an optional exponent as a finite double."""
    number = full_match_or_null(text, SCIENTIFIC).try_cast("double")
    return F.when(is_finite(number), number)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether the group has multiple distinct values. Variance merged across tasks is too imprecise for this."""
    return F.min(value) < F.max(value)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation, or null if either column is constant (where `corr` fails in ANSI mode).

    `x` and `y` must be null in the same rows.
    """
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def pearson_over(x: ColumnOrName, y: ColumnOrName, window: WindowSpec) -> Column:
    """Compute `pearson` over a window frame.

    Each frame is aggregated in a single pass, so a constant column has exactly zero variance.
    """
    return F.try_divide(
        F.covar_pop(x, y).over(window),
        F.stddev_pop(x).over(window) * F.stddev_pop(y).over(window),
    )
