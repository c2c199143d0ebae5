"""Date and timestamp expressions. All values are UTC, stored in types without a time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName, as_column
from tickertalk.functions.numbers import full_match_or_null

SECONDS_PER_DAY = 86_400

_YEAR = r"(?!0000)[0-9]{4}"
_PADDED = r"[0-9]{2}"
_UNPADDED = r"[0-9]{1,2}"
_DAY = f"{_YEAR}-{_PADDED}-{_PADDED}"


def parse_day(text: ColumnOrName) -> Column:
    """Parse a date in the exact format `2016-03-04`."""
    return full_match_or_null(text, _DAY).try_cast("date")


def parse_tweet_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format `2016-03-04T05:06:00Z`."""
    matched = full_match_or_null(text, f"{_DAY}T{_PADDED}:{_PADDED}:{_PADDED}Z")
    return F.substring(matched, 1, 19).try_cast("timestamp_ntz")


def parse_post_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in the format `2016/03/04 05:06:07`, with or without zero padding."""
    matched = full_match_or_null(
        text, f"{_YEAR}/{_UNPADDED}/{_UNPADDED} {_UNPADDED}:{_UNPADDED}:{_UNPADDED}"
    )
    return F.replace(matched, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")


def format_slashed(date_or_timestamp: ColumnOrName) -> Column:
    """Format a date as `2016/03/04` or a `timestamp_ntz` as `2016/03/04 05:06:07`.

    `date_format` would convert through the session time zone and shift times in a daylight-saving gap.
    """
    return F.replace(
        as_column(date_or_timestamp).cast("string"), F.lit("-"), F.lit("/")
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of a `timestamp_ntz`."""
    return as_column(timestamp).cast("date")


def month_of(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def epoch_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / SECONDS_PER_DAY).try_cast("int")
    )


def epoch_time(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a `timestamp_ntz`, returning null on overflow."""
    elapsed = F.try_multiply(F.expr("INTERVAL 1 SECOND"), seconds)
    return F.try_add(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), elapsed)


def slice_start(seconds: ColumnOrName, origin: int, duration: int) -> Column:
    """Floor epoch seconds to the start of their time bucket.

    Buckets are `duration` seconds long and extend in both directions from `origin`.
    """
    seconds = as_column(seconds)
    return seconds - F.pmod(seconds - origin, F.lit(duration))
