"""Jobs that process date-prefixed lines of forum text."""

from pyspark.sql import DataFrame

from tickertalk.operators import signals
from tickertalk.operators.counts import verbatim_word_counts
from tickertalk.operators.ranking import sort_by_key
from tickertalk.operators.smoothing import DEFAULT_FILTER, SavgolFilter
from tickertalk.operators.trends import daily_trend
from tickertalk.sinks.formats import (
    write_counts,
    write_tab_separated,
    write_trend_dates,
)
from tickertalk.sinks.runs import Run
from tickertalk.sources.dated import parse_dated_text
from tickertalk.workspace import materialize


def dated_word_counts(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Write `counts`: counts of tokens split on single spaces, without normalisation, sorted by word."""
    with Run(lines.sparkSession, output) as run:
        counts = sort_by_key(
            verbatim_word_counts(run.accept(parse_dated_text(lines))), "word"
        )
        run.write("counts", counts, write_counts)
        return counts


def trend_word_scores(
    lines: DataFrame, trend: DataFrame, output: str | None = None
) -> DataFrame:
    """Write `scores`: each word's total count, and its count on rising days minus falling days of `trend`."""
    with Run(lines.sparkSession, output) as run:
        return _publish_scores(run, run.accept(parse_dated_text(lines)), trend)


def words_vs_trend(
    lines: DataFrame,
    closes: DataFrame,
    output: str | None = None,
    savgol: SavgolFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Like `trend_word_scores`, but derive the trend from the smoothed daily `closes` and write it as `days`."""
    with Run(lines.sparkSession, output) as run:
        dated_text = run.accept(parse_dated_text(lines))
        trend = materialize(daily_trend(closes, savgol))
        run.write("days", trend, write_trend_dates)
        return _publish_scores(run, dated_text, trend)


def _publish_scores(run: Run, dated_text: DataFrame, trend: DataFrame) -> DataFrame:
    scores = sort_by_key(signals.trend_word_scores(dated_text, trend), "word")
    run.write("scores", scores, write_tab_separated)
    return scores
