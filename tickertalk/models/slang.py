"""Mine community slang for the sentiment lexicon using semantic orientation (Turney and Littman 2003).

Word similarity measures how much more often two words co-occur in passages than expected by chance. A word
that co-occurs with positive rather than negative words is proposed as positive, and vice versa.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.functions.text import bare_tag, is_plain_word, normalized_words
from tickertalk.operators.counts import count_tokens, remove_stopwords
from tickertalk.operators.joins import lookup_join
from tickertalk.operators.ranking import top_n_per_group
from tickertalk.operators.sentiment import join_lexicon
from tickertalk.workspace import materialize, materialize_and_measure

# Texts are split into passages of this many words to bound the co-occurrence window.
PASSAGE_WORDS = 50


def propose_slang(
    messages: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    min_orientation: float = 0.7,
    min_z_score: float = 3.0,
    max_similar_words: int = 3,
) -> DataFrame:
    """Return out-of-lexicon words with a proposed `polarity` and supporting statistics.

    `orientation` is the log odds of the word occurring in positive rather than negative passages, and `z_score`
    is that divided by its standard error; both must meet their thresholds in absolute value. `similar_words`
    lists the most similar lexicon words with the same polarity. Duplicate texts are counted once.
    """
    passages, totals = materialize_and_measure(
        _score_passages(messages, lexicon),
        size=F.count("*"),
        positive=F.expr("count_if(tone > 0)"),
        negative=F.expr("count_if(tone < 0)"),
    )
    occurrences = passages.selectExpr("explode(others) AS word", "tone", "anchors")
    word_counts = occurrences.groupBy("word").agg(
        F.expr("count(*) AS passages"),
        F.expr("count_if(tone > 0) AS plus"),
        F.expr("count_if(tone < 0) AS minus"),
    )
    # Smooth with one pseudocount, split by the class prior, to keep the odds finite without biasing them.
    prior = (totals["positive"] + 1) / (totals["positive"] + totals["negative"] + 2)
    smoothed_pos = F.col("plus") + prior
    smoothed_neg = F.col("minus") + (1 - prior)
    orientation = F.log(smoothed_pos / prior) - F.log(smoothed_neg / (1 - prior))
    scored = remove_stopwords(word_counts, stopwords).select(
        "word",
        F.signum(orientation).cast("int").alias("polarity"),
        orientation.alias("orientation"),
        (orientation / F.sqrt(1 / smoothed_pos + 1 / smoothed_neg)).alias("z_score"),
        "passages",
    )
    candidates = materialize(
        scored.filter(
            (F.abs("orientation") >= min_orientation)
            & (F.abs("z_score") >= min_z_score)
        )
    )

    candidate_occurrences = lookup_join(occurrences, candidates, "word")
    cooccurrences = count_tokens(
        candidate_occurrences, F.col("anchors"), "anchor", by=candidates.columns
    ).filter("anchor.polarity = polarity")
    anchor_counts = count_tokens(
        passages, F.col("anchors"), "anchor"
    ).withColumnRenamed("n", "anchor_passages")
    # Weight pointwise mutual information by the co-occurrence count so that one-off pairs do not dominate.
    similarity = F.expr(f"n * ln(n / passages * {totals['size']} / anchor_passages)")
    top_anchors = top_n_per_group(
        lookup_join(cooccurrences, anchor_counts, "anchor"),
        "word",
        [similarity.desc(), "anchor"],
        max_similar_words,
    )
    similar_words = F.expr(
        "array_join(sort_array(collect_list(struct(rank, anchor.word))).word, ' ') AS similar_words"
    )
    return top_anchors.groupBy(*candidates.columns).agg(similar_words)


def _score_passages(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each passage's distinct lexicon words (`anchors`), their summed polarity (`tone`) and other words."""
    deduplicated = messages.select(
        F.unhex(F.md5("text")).alias("id"), "text"
    ).dropDuplicates(["id"])
    tokenized = deduplicated.select("id", normalized_words("text").alias("all"))
    words = (
        tokenized.selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(all), 1), {PASSAGE_WORDS})) AS start",
        )
        .withColumn("word", F.explode(F.slice("all", "start", PASSAGE_WORDS)))
        .select("id", "start", bare_tag("word").alias("word"))
    )
    in_lexicon = F.isnotnull("polarity")
    passages = (
        join_lexicon(words, lexicon, "word", "left")
        .groupBy("id", "start")
        .agg(
            F.collect_set(F.when(in_lexicon, F.struct("word", "polarity"))).alias(
                "anchors"
            ),
            F.collect_set(
                F.when(~in_lexicon & is_plain_word("word"), F.col("word"))
            ).alias("others"),
        )
    )
    return passages.selectExpr(
        "anchors",
        "others",
        "aggregate(anchors.polarity, 0, (sum, next) -> sum + next) AS tone",
    )
