"""Sample a corpus to match target token shares by source, language, topic or any other columns.

Token counts are aggregated into *cells*, one per combination of values. Iterative proportional fitting, or raking
(Deming and Stephan, 1940), scales the cells to each margin in turn until all targets are met. A cell's fitted
tokens divided by its available tokens gives the sampling probability of each of its documents.

Only built-in Spark expressions are used: no Python runs on the executors, and cells are never collected to the driver.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertalk.llm.documents import (
    WORD,
    left_join_on_key,
    document_key,
    hint_shuffle_hash,
    unused_column_name,
    text,
)
from tickertalk.llm.topics import TopicConfig, assign_topics
from tickertalk.operators.joins import lookup_join
from tickertalk.workspace import ScratchTable

# Fitting has stalled once an iteration changes the weights by less than this fraction of the remaining error.
MIN_IMPROVEMENT = 0.02
# Up to this many cells are raked in a single task to avoid a shuffle.
CELLS_IN_ONE_TASK = 100_000


@dataclass(frozen=True)
class SmoothedTarget:
    """Target shares proportional to each value's token count raised to `exponent`: 1 keeps the mix, 0 is uniform.

    Targets for rare values are capped so they stay feasible: their sampling probability rises at most halfway to 1.
    `within` names an earlier margin whose targets are subdivided in this way. Use it when two margins are
    correlated, such as topic and language, where smoothing each independently would produce conflicting targets.
    """

    exponent: float = 0.7
    within: str | None = None


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling `token_share` of all tokens, with `targets` keyed by column name.

    A target is a `SmoothedTarget` or a mapping from values to relative weights. Unlisted values get zero weight,
    and values missing from the corpus are ignored. A margin has converged if its error is at most `tolerance`.
    """

    targets: Mapping[str, SmoothedTarget | Mapping[str | None, float]]
    token_share: float = 0.5
    tolerance: float = 1e-3
    max_sweeps: int = 100
    seed: int = 0

    def __post_init__(self):
        weights = [
            w
            for target in self.targets.values()
            if isinstance(target, Mapping)
            for w in target.values()
        ]
        if (
            not self.targets
            or not 0 < self.token_share <= 1
            or min(weights, default=0) < 0
        ):
            raise ValueError(
                "need a target, a token share in (0, 1], and no negative weights"
            )
        for i, target in enumerate(self.targets.values()):
            if isinstance(target, SmoothedTarget) and target.within not in (
                None,
                *list(self.targets)[:i],
            ):
                raise ValueError(f"{target.within} is not an earlier margin")


BALANCED_MIXTURE = Mixture(
    {
        "source": SmoothedTarget(),
        "lang": SmoothedTarget(),
        "topic": SmoothedTarget(within="lang"),
    }
)


class RakingResult(NamedTuple):
    """Per-cell sampling `probabilities`, and a `report` of `goal` and `expected` tokens for each margin value.

    `errors` maps each margin to its total absolute error, as a fraction of the token budget.
    """

    probabilities: DataFrame
    report: DataFrame
    errors: dict[str, float]


def mix(
    docs: DataFrame,
    mixture: Mixture,
    token_count: Column | None = None,
    key: Column | None = None,
) -> DataFrame:
    """Return every row with its `n_tokens`, its calibrated sampling `probability` and a `selected` flag.

    `token_count` defaults to the word count of `text`; null or negative counts are treated as 0. Margin values are
    compared as strings, and null is a regular value. Sampling is without replacement, so a target that exceeds the
    available tokens is met as far as possible, with a warning. A cell with no tokens has probability 0. Selection
    hashes the seed and `key` (id and text by default), so it is deterministic and duplicate rows get the same
    result. Empty input returns no rows. Each text must fit in a task's memory.
    """
    token_count = (
        F.regexp_count(text(), F.lit(WORD)) if token_count is None else token_count
    )
    counted = docs.withColumn(
        "n_tokens", F.greatest(token_count.cast("long"), F.lit(0))
    )
    weighted = left_join_on_key(
        counted, F.struct(*_margins(mixture)), rake(counted, mixture).probabilities
    )
    weighted = weighted.withColumn("probability", F.coalesce("probability", F.lit(0.0)))
    sample_hash = F.xxhash64(
        document_key() if key is None else key, F.lit(mixture.seed)
    )
    return weighted.withColumn(
        "selected",
        F.shiftrightunsigned(sample_hash, 11) / float(1 << 53) < F.col("probability"),
    )


def mix_by_topic(
    docs: DataFrame,
    mixture: Mixture = BALANCED_MIXTURE,
    topics: TopicConfig = TopicConfig(),
) -> DataFrame:
    """Run `mix` with a `topic` margin learned from the texts.

    The topic model's terms are used as tokens so that texts are read and tokenized only once. Of the input columns,
    only `doc_id` and the margins are returned, along with the join `key` used by `selected_rows`.
    """
    input_margins = [name for name in mixture.targets if name != "topic"]
    keyed_docs = docs.select(
        "doc_id", *input_margins, _row_key(mixture).alias("key"), "text"
    )
    return mix(
        assign_topics(keyed_docs, topics), mixture, F.col("n_terms"), F.col("key.doc")
    ).drop("n_terms")


def selected_rows(
    docs: DataFrame,
    mixture: Mixture = BALANCED_MIXTURE,
    topics: TopicConfig = TopicConfig(),
) -> DataFrame:
    """Filter `docs` to the rows selected by `mix_by_topic`, leaving them unchanged."""
    key_col = unused_column_name(docs, "_key")
    selected_keys = (
        mix_by_topic(docs, mixture, topics)
        .filter("selected")
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    return lookup_join(
        docs.withColumn(key_col, _row_key(mixture)),
        hint_shuffle_hash(selected_keys),
        key_col,
        "left_semi",
    ).drop(key_col)


def rake(counted: DataFrame, mixture: Mixture) -> RakingResult:
    """Fit rows with `n_tokens` to the targets and warn about any that are missed. Later margins take precedence."""
    cells = (
        counted.groupBy(*_margins(mixture))
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    margins = dict(zip(mixture.targets, cells.columns))
    initial = cells.withColumns(
        {"weight": F.col("tokens") * float(mixture.token_share), "corpus": F.lit(True)}
    )
    fitted = ScratchTable(
        initial.withColumn("corpus_goal", F.col("weight")),
        budget=F.sum("weight"),
        cells=F.count("*"),
    )
    budget = fitted.measured["budget"] or 0.0
    single_partition = fitted.measured["cells"] <= CELLS_IN_ONE_TASK
    parents = {}
    for margin, target in zip(margins.values(), mixture.targets.values()):
        parents[margin] = margins.get(
            target.within if isinstance(target, SmoothedTarget) else None, "corpus"
        )
        with fitted:
            fitted = ScratchTable(
                _with_margin_targets(
                    fitted.rows, margin, target, parents[margin], single_partition
                )
            )

    for _ in range(mixture.max_sweeps):
        with fitted:
            fitted = _run_raking_iteration(fitted.rows, parents, single_partition)
        max_error = max(fitted.measured[margin] or 0 for margin in margins.values())
        if (
            max_error <= mixture.tolerance * budget
            or fitted.measured["moved"] < MIN_IMPROVEMENT * max_error
        ):
            break

    report = _build_margin_report(fitted.rows, margins)
    abs_errors = (
        report.groupBy("margin").agg(F.expr("sum(abs(goal - expected))")).collect()
    )
    errors = dict.fromkeys(margins, 0.0) | {
        name: abs_error / budget for name, abs_error in abs_errors
    }
    if missed := [
        f"{name} by {error:.1%}"
        for name, error in errors.items()
        if error > mixture.tolerance
    ]:
        warnings.warn(
            f"missed targets: {', '.join(missed)}; they conflict, exceed the corpus or need more sweeps"
        )
    cell_key = F.struct(*margins.values()).alias("cell")
    return RakingResult(
        fitted.rows.select(cell_key, F.expr("weight / tokens AS probability")),
        report,
        errors,
    )


def _margins(mixture: Mixture) -> list[Column]:
    """Return the margin columns, each wrapped in a struct to make joins null-safe."""
    values = (F.col(name).cast("string").alias("value") for name in mixture.targets)
    return [F.struct(value).alias(f"m{i}") for i, value in enumerate(values)]


def _row_key(mixture: Mixture) -> Column:
    input_margins = (
        margin
        for name, margin in zip(mixture.targets, _margins(mixture))
        if name != "topic"
    )
    return F.struct(document_key().alias("doc"), *input_margins)


def _with_group_sums(
    cells: DataFrame, by: Sequence[str], single_partition: bool, **exprs: str
) -> DataFrame:
    """Add a column for each SQL expression in `exprs` with its sum over the cells grouped by `by`."""
    if single_partition:
        window = Window.partitionBy(*by)
        return cells.coalesce(1).withColumns(
            {name: F.sum(F.expr(expr)).over(window) for name, expr in exprs.items()}
        )
    sums = cells.groupBy(*by).agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in exprs.items())
    )
    return lookup_join(cells.drop(*exprs), sums, by)


def _with_margin_targets(
    cells: DataFrame,
    margin: str,
    target: SmoothedTarget | Mapping[str | None, float],
    parent: str,
    single_partition: bool,
) -> DataFrame:
    """Allocate the `parent` margin's targets to this margin's values, then to their cells pro rata by token count."""
    if isinstance(target, SmoothedTarget):
        share = F.pow("value_tokens", float(target.exponent))
        cap = "tokens * (1 + wanted / available) / 2"
    else:
        map_args = [
            F.lit(item)
            for key, weight in target.items()
            if key is not None
            for item in (str(key), float(weight))
        ]
        value_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), F.col(margin).value
        )
        share = F.when(
            F.col(margin).value.isNull(), float(target.get(None, 0))
        ).otherwise(value_weight)
        cap = "goal"

    with_shares = _with_group_sums(
        cells, [parent, margin], single_partition, value_tokens="tokens"
    )
    with_shares = with_shares.withColumn(
        "share", share * F.expr("tokens / value_tokens")
    )
    with_totals = _with_group_sums(
        with_shares,
        [parent],
        single_partition,
        shares="share",
        wanted=f"{parent}_goal",
        available="tokens",
    )
    uncapped = with_totals.withColumn(
        "goal", F.expr("ifnull(try_divide(wanted * share, shares), 0)")
    )
    # Redistribute any excess over the cap to the other values, in proportion to their headroom.
    with_headroom = uncapped.withColumn("room", F.expr(f"{cap} - goal"))
    with_excess = _with_group_sums(
        with_headroom,
        [parent],
        single_partition,
        excess="greatest(-room, 0)",
        all_room="greatest(room, 0)",
    )
    capped_goal = F.expr("goal + if(room > 0, room * excess / all_room, room)")
    return with_excess.select(*cells.columns, capped_goal.alias(f"{margin}_goal"))


def _run_raking_iteration(
    cells: DataFrame, parents: Mapping[str, str], single_partition: bool
) -> ScratchTable:
    """Scale to each margin in turn, within its parent. Record the total weight change (`moved`) and margin errors."""
    scaled = cells.withColumn("before", F.col("weight"))
    for margin, parent in parents.items():
        with_totals = _with_group_sums(
            scaled,
            [parent, margin],
            single_partition,
            goal=f"{margin}_goal",
            reached="weight",
            parts="1",
        )
        error = "abs(goal - reached) / parts"
        weight = "least(ifnull(try_divide(weight * goal, reached), 0), tokens)"
        scaled = with_totals.withColumns(
            {f"{margin}_error": F.expr(error), "weight": F.expr(weight)}
        )
    error_metrics = {margin: F.sum(f"{margin}_error") for margin in parents}
    return ScratchTable(
        scaled, moved=F.expr("sum(abs(weight - before))"), **error_metrics
    )


def _build_margin_report(cells: DataFrame, margins: Mapping[str, str]) -> DataFrame:
    entries = (
        F.struct(
            F.lit(name).alias("margin"),
            F.col(margin).value.alias("value"),
            F.col(f"{margin}_goal").alias("goal"),
        )
        for name, margin in margins.items()
    )
    unpivoted = cells.select(F.inline(F.array(*entries)), "weight")
    return unpivoted.groupBy("margin", "value").agg(
        F.sum("goal").alias("goal"), F.sum("weight").alias("expected")
    )
