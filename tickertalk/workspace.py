"""Checkpoints and scratch tables that keep intermediate data on shared storage so it survives executor loss."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickertalk.filesystem import make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def register_pickle_by_value(module_name: str) -> None:
    """Register a module or package to be pickled by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tickertalk-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that lasts for the lifetime of the application."""
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a reliable checkpoint, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save_state(rows: DataFrame) -> DataFrame:
    """Write the state of an iterative job to a scratch Parquet table and read it back.

    A checkpoint would inherit Catalyst's size estimate. Each self-join squares that estimate, and after
    two dozen iterations computing it takes longer than the job itself. A table reports its actual size.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/state"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize` and compute the aggregate `metrics` in the same pass."""
    return _store_and_measure(materialize, rows, metrics)


def save_state_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `save_state` and compute the aggregate `metrics` in the same pass."""
    return _store_and_measure(save_state, rows, metrics)


class ScratchTable:
    """A large intermediate result that is written once and can be dropped early to free disk space.

    `rows` reads the table, and `measured` holds the aggregate metrics observed during the write. The write
    job's shuffle files are cleaned up as soon as it finishes. Exiting a `with` block drops the table.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        spark = rows.sparkSession
        folder = f"{get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
        self._remove = make_temporary_folder(spark, folder)

        def store(df: DataFrame) -> DataFrame:
            with _override_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
                df.write.parquet(f"{folder}/rows", compression="zstd")
            return spark.read.schema(df.schema).parquet(f"{folder}/rows")

        self.rows, self.measured = (
            _store_and_measure(store, rows, metrics) if metrics else (store(rows), {})
        )

    def drop(self) -> None:
        """Remove the table's files; `rows` cannot be read afterwards."""
        self._remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.drop()


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def _store_and_measure(
    store: Callable[[DataFrame], DataFrame], rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    stored = store(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return stored, observation.get
