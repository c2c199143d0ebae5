"""Hashtag co-occurrence counts that avoid quadratic cost in the length of a text."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.numbers import total
from tickertalk.functions.text import extract_hashtags, extract_tags
from tickertalk.operators.fetches import get_latest_fetch
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.totals import sum_by
from tickertalk.workspace import materialize, materialize_and_measure

# Maximum size of a short tag set. It has fewer than 500 pairs, which are generated without repartitioning.
SHORT_SET = 32


def tagged_tweets(tweets: DataFrame, bare: bool = False) -> DataFrame:
    """Return the distinct, sorted `tags` of each tweet whose latest fetch has any; `bare` strips the '#'s."""
    tags = extract_tags("text") if bare else extract_hashtags("text")
    latest = get_latest_fetch(
        tweets, "tweet_id", F.sort_array(F.array_distinct(tags)).alias("tags")
    )
    return latest.filter("size(tags) > 0").select("tags")


@dataclass(frozen=True)
class TagSets:
    """Distinct sets of `tags` with their `tweets` counts, so a campaign's duplicate tweets collapse to one row."""

    rows: DataFrame
    tweets: int
    has_long_sets: bool

    @classmethod
    def of(cls, tweets: DataFrame, bare: bool = False) -> Self:
        """Build and materialize the distinct tag sets from `tagged_tweets`."""
        tag_sets, totals = materialize_and_measure(
            tagged_tweets(tweets, bare)
            .groupBy("tags")
            .agg(F.count("*").alias("tweets")),
            tagged=total("tweets"),
            long_sets=F.count_if(F.size("tags") > SHORT_SET),
        )
        return cls(tag_sets, totals["tagged"], totals["long_sets"] > 0)

    def use(self) -> DataFrame:
        """Count the `tweets` that contain each `tag`."""
        return sum_by(["tag"], self.rows.selectExpr("explode(tags) AS tag", "tweets"))

    def short_pairs(self) -> DataFrame:
        """Return each tag pair `a` < `b` with its tweet count `n`, over short sets only."""
        return _count_pairs(
            self.rows.filter(F.size("tags") <= SHORT_SET), start=F.lit(1)
        )

    def long_members(self) -> DataFrame:
        """Explode long sets into one row per `set` (a hash of its tags) and `tag`, with the set's `tweets` count."""
        long_sets = self.rows.filter(F.size("tags") > SHORT_SET).withColumn(
            "set", F.md5(F.array_join("tags", " "))
        )
        return long_sets.selectExpr("set", "explode(tags) AS tag", "tweets")

    def repeated_pairs(self) -> DataFrame:
        """Return tag pairs `a` < `b` that co-occur in at least two tweets, with the exact count `n`.

        If a tag occurs in only one long-set tweet, its pairs can repeat only if they also occur in a short set.
        Those pairs are looked up in that tweet, so long sets are expanded only over tags that recur among them.
        """
        if not self.has_long_sets:
            return self.short_pairs().filter("n > 1")
        short_counts = materialize(self.short_pairs())
        members = materialize(self.long_members())
        long_usage = members.groupBy("tag").agg(
            F.sum("tweets").alias("uses"), F.min("set").alias("set")
        )

        directed = short_counts.selectExpr(
            "a", "b", "stack(2, a, b, b, a) AS (tag, partner)"
        )
        probes = lookup_join(directed, long_usage.filter("uses = 1"), "tag").selectExpr(
            "a", "b", "set", "partner AS tag"
        )
        matched = (
            lookup_join(probes, members, ["set", "tag"], "left_semi")
            .selectExpr("a", "b", "1 AS n")
            .distinct()
        )

        recurring = (
            lookup_join(members, long_usage.filter("uses > 1"), "tag", "left_semi")
            .groupBy("set", "tweets")
            .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
        )
        return sum_by(
            ["a", "b"], short_counts, matched, count_pairs_distributed(recurring)
        ).filter("n > 1")


def count_pairs_distributed(tag_sets: DataFrame) -> DataFrame:
    """Sum `tweets` as `n` for each pair `a` before `b` in `tags` of any length, splitting long sets across tasks."""
    chunks = tag_sets.withColumn(
        "start", F.expr(f"explode(sequence(1, size(tags), {SHORT_SET}))")
    )
    return _count_pairs(chunks.repartition("tags", "start"), start=F.col("start"))


def _count_pairs(tag_sets: DataFrame, start: Column) -> DataFrame:
    """Count the pairs whose first tag is in the slice of `SHORT_SET` tags beginning at position `start`."""
    first_tags = tag_sets.select(
        "*", F.posexplode(F.slice("tags", start, SHORT_SET)).alias("offset", "a")
    )
    later_tags = F.slice("tags", start + F.col("offset") + 1, F.size("tags"))
    return sum_by(
        ["a", "b"],
        first_tags.select(
            "a", F.explode(later_tags).alias("b"), F.col("tweets").alias("n")
        ),
    )
