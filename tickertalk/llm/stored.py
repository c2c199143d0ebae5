"""Persist small, fixed-size model parameters as a single-row Parquet table on any file system."""

import io

import numpy as np
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays) -> None:
    """Save named arrays, lists or scalars to `path`, which must not already exist."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, allow_pickle=False, **arrays)
    spark.createDataFrame([(buffer.getvalue(),)], "arrays binary").coalesce(
        1
    ).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`, keyed by name."""
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first().arrays)))
