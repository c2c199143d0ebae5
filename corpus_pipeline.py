"""Corpus preprocessing pipeline: language filtering, near and substring deduplication, mixing and tokenization.

Every stage takes `(spark, docs, sf_dir)`. All but the last return the `documents` schema, and all drop extra input
columns regardless of name. Empty input produces empty output. Text length is limited only by what fits in a task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertalk.llm.bpe import BytePairTokenizer
from tickertalk.llm.documents import WORD
from tickertalk.llm.language import LanguageModel
from tickertalk.llm.mixing import BALANCED_MIXTURE, selected_rows
from tickertalk.llm.paragraphs import remove_repeated_text
from tickertalk.llm.queries import TOKENIZER_FILE, read_table
from tickertalk.llm.simhash import SimHash, drop_near_duplicates
from tickertalk.workspace import create_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a confident language prediction and set `lang` to that prediction.

    The model is trained on the labelled input rows. Texts that are null, contain no letters or are in an unknown
    language are dropped; if no row is labelled, all rows are dropped. Duplicate rows are kept or dropped together.
    Nulls in other columns have no effect.
    """
    docs = docs.select(COLUMNS)
    accepted_df = LanguageModel.fit(docs).identify(docs).filter("NOT rejected")
    return accepted_df.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster, ordering null IDs last.

    Null texts and texts without words form one cluster. Duplicate rows collapse to one; ID ties are broken by text.
    """
    return drop_near_duplicates(
        docs.select(COLUMNS), SimHash(shingle_words=3, max_distance=3)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update `n_chars`.

    A document is dropped only if the removal leaves it with no words. Null IDs sort first, and ID ties are broken
    by text. Null and empty texts are unchanged. Duplicate rows count as one document, so they are not deduplicated
    against each other.
    """
    deduped_df = remove_repeated_text(docs.select(COLUMNS))
    has_removals = F.col("n_removed_words") > 0
    filtered_df = deduped_df.filter(~has_removals | F.col("text").rlike(WORD))
    return filtered_df.withColumn(
        "n_chars", F.when(has_removals, F.length("text")).otherwise(F.col("n_chars"))
    ).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, using smoothed proportions of sources, languages and topics learned from the texts.

    A null source or language is treated as its own category. Texts that are null or contain no letters or digits
    have no tokens and are dropped. Duplicate rows are sampled or dropped together, including those with a null ID.
    """
    return selected_rows(docs.select(COLUMNS), BALANCED_MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a SHA-256 digest of the decoded text.

    All rows are preserved, including duplicates and rows with nulls. A null or empty text has no tokens.
    """
    decoded_df = (
        BytePairTokenizer(TOKENIZER_FILE).round_trip(docs.select(COLUMNS)).drop("text")
    )
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to `<output>/<stage name>`, which must not already exist, and read back
    as the next stage's input. `output` defaults to a scratch directory for the session.
    """
    output = output or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
