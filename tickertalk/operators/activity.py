"""Tweet volume, defined as the number of tweets plus their retweets."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions import ColumnOrName
from tickertalk.functions.times import day_of

Periods = Mapping[str, Sequence[int]]

# Maps each period in the volume chart to the years it covers.
PERIODS: Periods = {"2011-2014": range(2011, 2015), "2015-2017": range(2015, 2018)}


def tweet_weight(retweets: ColumnOrName = "retweets") -> Column:
    """Return a tweet's contribution to volume: one plus its retweet count, treating null as zero."""
    return F.zeroifnull(retweets) + 1


def daily_volume(tweets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `volume` per `by` group and `day`, ignoring null `posted_at`. Days without tweets are omitted."""
    grouped = tweets.filter("posted_at IS NOT NULL").groupBy(
        *by, day_of("posted_at").alias("day")
    )
    return grouped.agg(F.sum(tweet_weight()).alias("volume"))


def volume_by_period(tweets: DataFrame, periods: Periods = PERIODS) -> DataFrame:
    """Return daily volume labeled with the first `period` containing the day's year, or null if none matches."""
    labels = [
        F.when(F.year("day").isin(*years), name) for name, years in periods.items()
    ]
    return daily_volume(tweets).select(
        "day", F.coalesce(*labels).alias("period"), "volume"
    )


def filter_years(
    df: DataFrame, years: Iterable[int], day_col: str = "day"
) -> DataFrame:
    """Keep rows whose `day_col` falls in one of `years`. The extra date range filter enables predicate pushdown."""
    years = sorted(years)
    if not years:
        return df.limit(0)
    in_range = F.expr(
        f"`{day_col}` BETWEEN make_date({years[0]}, 1, 1) AND make_date({years[-1]}, 12, 31)"
    )
    return df.filter(in_range & F.year(day_col).isin(years))
