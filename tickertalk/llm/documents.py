"""Shared column expressions and schema conventions for the text operators.

A document has a `doc_id` and a `text`. Both are nullable, ids need not be unique, and extra columns are allowed.
Operators overwrite columns that share a name with their outputs and pass the others through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.operators.joins import lookup_join

WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text() -> Column:
    """Return the `text` column as a string, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def words(column: Column) -> Column:
    """Split a string column into words on ASCII whitespace."""
    return F.regexp_extract_all(column, F.lit(WORD), 0)


def document_key() -> Column:
    """Return a struct key that identifies a document and sorts by `id` (nulls first), then by text hash.

    Rows with the same id and text are treated as one document.
    """
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64(text()).alias("digest"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_columns = {column.lower() for column in df.columns}
    while any(column.endswith(name) for column in existing_columns):
        name += "_"
    return name


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table that grows with the corpus, to avoid broadcasting it or sorting texts."""
    return df.hint("shuffle_hash")


def left_join_on_key(docs: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left join `lookup` onto `docs`, matching `key` to the first column of `lookup`, which must be unique."""
    key_name = unused_column_name(docs, "_key")
    value_columns = lookup.columns[1:]
    keyed = docs.withColumn(key_name, key).drop(*value_columns)
    return lookup_join(
        keyed, lookup.toDF(key_name, *value_columns), key_name, "left"
    ).drop(key_name)
