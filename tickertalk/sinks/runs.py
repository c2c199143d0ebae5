"""Atomic output for batch jobs.

Each run writes its tables to a new folder under the job's output folder, then marks it complete.
An interrupted run is never marked complete, so readers and reruns ignore its partial output.
"""

import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickertalk.filesystem import iter_complete_folders, mark_complete
from tickertalk.sinks.formats import write_parquet
from tickertalk.sources.parsed import ParseResult
from tickertalk.workspace import create_scratch_folder


class Run:
    """Context manager for a run's output folder. Uses the session's scratch space if `output` is not set."""

    def __init__(self, spark: SparkSession, output: str | None):
        name = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{output or create_scratch_folder(spark)}/{name}"
        self._spark = spark
        self._threads = ThreadPoolExecutor()
        self._writes: list[Future] = []

    def write(
        self,
        name: str,
        df: DataFrame,
        writer: Callable[..., None] = write_parquet,
        **options,
    ) -> None:
        """Write a table asynchronously. The write shares the cluster with the job's subsequent steps."""
        writer_in_job_group = inheritable_thread_target(self._spark)(writer)
        self._writes.append(
            self._threads.submit(
                writer_in_job_group, df, f"{self.folder}/{name}", **options
            )
        )

    def accept(self, parsed: ParseResult) -> DataFrame:
        """Write the rejected rows to the `rejected` table and return the valid rows."""
        self.write("rejected", parsed.rejected)
        return parsed.good

    def store(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Write a Parquet table synchronously and read it back to avoid recomputation downstream."""
        path = f"{self.folder}/{name}"
        write_parquet(df, path, **options)
        return self._spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._threads.shutdown()
        if exc_value is None:
            for future in self._writes:
                future.result()
            mark_complete(self._spark, self.folder)


def find_latest_run(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest completed run under `output`."""
    latest_run = next(iter_complete_folders(spark, output), None)
    if latest_run is None:
        raise FileNotFoundError(f"no complete run under {output}")
    return f"{output}/{latest_run}"
