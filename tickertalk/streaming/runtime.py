"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickertalk.filesystem import exists
from tickertalk.sinks.merged_table import MergedTable

# State is never evicted, so keep it on executor disks with RocksDB and upload only the changelog.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Target:
    """A stream's output (`folder`) and checkpoint (`progress`) paths, which must be kept together on shared storage.

    If `every` is a trigger interval, such as "1 minute", the stream runs until stopped. Otherwise it processes
    the available data and terminates, and the next run resumes from the checkpoint.
    """

    folder: str
    progress: str
    every: str | None = None

    @classmethod
    def under(cls, folder: str, every: str | None = None) -> Self:
        """Create a target that stores both its tables and its checkpoints under `folder`."""
        return cls(folder, f"{folder}/progress", every)

    def append(self, table_name: str, stream: DataFrame) -> StreamingQuery:
        """Start appending a stream to the Parquet table `table_name` with exactly-once semantics."""
        path = f"{self.folder}/{table_name}"
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
            path,
        )

    def for_each_batch(
        self,
        table: MergedTable,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that updates `table` via `process_batch(batch, batch_id)`. Failed batches replay on restart."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
            table.path,
        )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, table_path: str
    ) -> StreamingQuery:
        checkpoint_path = f"{self.progress}/{table_path.rpartition('/')[2]}"
        # Without the checkpoint, batch IDs would restart at 0 and the table would skip new batches as replays.
        if exists(spark, table_path) and not exists(spark, checkpoint_path):
            raise FileNotFoundError(
                f"{table_path} exists, but the progress of its stream is not at {checkpoint_path}"
            )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        # A query copies the session config when it starts, so these defaults only need to be set temporarily.
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class LiveTable:
    """Running streaming queries and a `read` function that returns their output table at any time."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Return the table once all queries have terminated. If one fails, stop the others and raise its error."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. They resume from their checkpoints when restarted."""
        for query in self.queries:
            query.stop()
