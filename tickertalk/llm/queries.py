"""Named queries. Each takes `(spark, data_dir)` and applies one operator to a full table in that directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.llm.bpe import BytePairTokenizer
from tickertalk.llm.importance import ImportanceModel, resample
from tickertalk.llm.katz import KatzModel
from tickertalk.llm.language import LanguageModel
from tickertalk.llm.licenses import builtin_licenses, scan_licenses
from tickertalk.llm.line_rules import STATISTICS_COLUMNS, apply_quality_rules
from tickertalk.llm.mixing import BALANCED_MIXTURE, mix_by_topic
from tickertalk.llm.neighbours import nearest_neighbours
from tickertalk.llm.paragraphs import remove_repeated_text
from tickertalk.llm.quality import GradeModel
from tickertalk.llm.simhash import near_duplicate_groups
from tickertalk.llm.toxicity import ToxicityModel

TOKENIZER_FILE = "word_bpe_49k.json"
TOXIC, POOR, GOOD = range(3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`: `documents`, `labels`, `embeddings`, `benchmark` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for whether `doc_id` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all vectors, of each vector whose ID is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 100 = 0"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document, and report what was removed."""
    deduped_df = remove_repeated_text(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_removed_words > 0 AS has_repeats",
        "n_removed_words",
        "removed",
        "text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are `held_out` from training."""
    docs_df = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    model = LanguageModel.fit(docs_df.filter("NOT held_out"))
    return model.identify(docs_df.select("doc_id", "held_out", "text")).drop("text")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 = toxic, 1 = poor, 2 = good) and whether it is likely to be good.

    Documents with multiple labels use the lowest grade. One fifth of the documents are `held_out` from training.
    """
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(5, 0).alias("held_out"), "text"
    )
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, POOR)
        .when(F.col("quality") == 1, GOOD)
    )
    grades_df = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min(grade).alias("grade"))
    )
    model = GradeModel.fit(docs_df.filter("NOT held_out"), grades_df)
    return model.grade(docs_df, min_grade=GOOD).drop("text")


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition statistics, strip per-source boilerplate and flag whether enough of each document remains."""
    checked_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    removal_columns = ("n_removed_lines", "n_removed_chars", "depleted", "clean_text")
    return checked_df.select(
        "doc_id", *STATISTICS_COLUMNS, "base_failed", "kept", *removal_columns
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        BytePairTokenizer(tokenizer_file)
        .round_trip(docs_df, packed=True)
        .selectExpr(
            "doc_id",
            "n_tokens",
            "sha2(token_ids, 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), builtin_licenses(spark)
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model, with one seventh `held_out` from training."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(7, 2).alias("held_out"), "text"
    )
    model, scored_df = KatzModel.fit_and_score(docs_df, ~F.col("held_out"))
    return scored_df.selectExpr(
        *(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{model.train_tokens}L AS train_tokens",
            "base_score",
            "score",
        ),
        "pow(10, -score / n_tokens) AS perplexity",
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the tokens with smoothed marginals, returning each document's probability and selection flag."""
    mixture_df = mix_by_topic(
        read_table(spark, data_dir, "documents"), BALANCED_MIXTURE
    )
    return mixture_df.select(
        "doc_id", *BALANCED_MIXTURE.targets, "n_tokens", "probability", "selected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One quarter of the documents are `held_out` from training."""
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(4, 2).alias("held_out"), "text"
    )
    model = ToxicityModel.fit(
        docs_df.filter("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    return model.score(docs_df).drop("text")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts, and rank the 10% that are sampled."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = ImportanceModel.fit(docs_df, read_table(spark, data_dir, "benchmark"))
    return resample(model.weigh(docs_df).drop("text")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
