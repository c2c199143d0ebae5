"""File-based upserts for clusters without a transactional table format."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertalk.filesystem import (
    iter_complete_folders,
    mark_complete,
    read_text_file,
    list_subfolders,
    write_text_file,
)
from tickertalk.sinks.id_ranges import files_holding, write_ranges

# Text formats would otherwise truncate timestamps to milliseconds.
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_INDEX_FILE = "_index.json"

# Maps each bucket to its (folder, generation) entries, oldest first. The generation is the number of compactions.
Index = dict[str, list[tuple[str, int]]]


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table stored as versioned folders of changes, which `combine` reduces to the current rows.

    A merge writes only its own changes, partitioned by `bucket_by`. Once a bucket has `compact_every` folders
    of the same generation, they are compacted into one folder of the next generation, so a row is rewritten
    only a logarithmic number of times, and only when its bucket is updated. A version becomes visible once it
    is marked complete, so an interrupted merge leaves the table unchanged. Concurrent writers are not supported.

    `combine` must return the same result if it was already applied to part of its input, as "latest per key",
    "sum per key" and "distinct" do. All rows for a key must be in the same bucket, and `bucket_by` must have
    low cardinality (e.g. months). For a Parquet table that is looked up by id, set `range_by` to the id column
    instead, which range-partitions the table by id.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame]
    file_format: str = "parquet"
    bucket_by: str | None = None
    range_by: str | None = None
    compact_every: int = 8

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.combine(self.changes())

    def changes(
        self, before: int | None = None, touched: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored rows of all versions earlier than `before`, without applying `combine`.

        If `touched` is given, prune the scan to the buckets or id ranges that its rows belong to.
        """
        index = self._index(before)
        if touched is not None and self.range_by:
            return self._scan(files_holding(touched, self.range_by, self._paths(index)))
        if index and touched is not None:
            buckets = (
                f"{self.bucket_by}={value}"
                for (value,) in touched.select(self.bucket_by).distinct().collect()
            )
            index = {bucket: index[bucket] for bucket in buckets if bucket in index}
        return self._scan(self._paths(index))

    def next_version(self) -> int:
        """Return the version number for the next merge."""
        return next(
            (
                _parse_version(name) + 1
                for name in iter_complete_folders(self.spark, self.path)
            ),
            0,
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> bool:
        """Commit `changes` and return True. Streams pass their batch id as `version`; a replay returns False."""
        current_version = self.next_version() - 1
        version = current_version + 1 if version is None else version
        if version < current_version:
            raise ValueError(
                f"{self.path} is at version {current_version}: the progress of its stream was lost or reset"
            )
        if version == current_version:
            return False

        name = f"{version:012d}-{uuid.uuid4().hex[:8]}"
        index = self._index()
        generation = 0
        while True:
            folder = (
                f"{name}/compacted-{generation}" if generation else f"{name}/changes"
            )
            to_compact: Index = {}
            for bucket in self._write(changes, folder):
                entries = index.setdefault(bucket, [])
                entries.append((folder, generation))
                if (
                    sum(
                        entry_generation == generation
                        for _, entry_generation in entries
                    )
                    >= self.compact_every
                ):
                    index[bucket], to_compact[bucket] = (
                        entries[: -self.compact_every],
                        entries[-self.compact_every :],
                    )
            if not to_compact:
                break
            changes, generation = (
                self.combine(self._scan(self._paths(to_compact))),
                generation + 1,
            )
        write_text_file(
            self.spark, f"{self.path}/{name}/{_INDEX_FILE}", json.dumps(index)
        )
        mark_complete(self.spark, f"{self.path}/{name}")
        return True

    def superseded_folders(self) -> list[str]:
        """List the folders no longer needed by readers or a replayed batch, which a retention job can delete."""
        latest_version = self.next_version() - 1
        referenced_paths = {
            *self._paths(self._index()),
            *self._paths(self._index(before=latest_version)),
        }
        superseded = []
        for name in iter_complete_folders(self.spark, self.path):
            paths = [f"{self.path}/{name}"]
            for _ in range(2 if self.bucket_by else 1):
                paths = [
                    f"{path}/{subfolder}"
                    for path in paths
                    for subfolder in list_subfolders(self.spark, path)
                ]
            if _parse_version(
                name
            ) < latest_version - 1 and referenced_paths.isdisjoint(paths):
                paths = [f"{self.path}/{name}"]
            superseded += [path for path in paths if path not in referenced_paths]
        return superseded

    def _index(self, before: int | None = None) -> Index:
        for name in iter_complete_folders(self.spark, self.path):
            if before is None or _parse_version(name) < before:
                return json.loads(
                    read_text_file(self.spark, f"{self.path}/{name}/{_INDEX_FILE}")
                )
        return {}

    def _paths(self, index: Index) -> list[str]:
        return [
            f"{self.path}/{folder}/{bucket}".rstrip("/")
            for bucket, entries in index.items()
            for folder, _ in entries
        ]

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        """Write `rows` to `folder` and return the buckets that received data."""
        if self.range_by:
            write_ranges(rows, self.range_by, f"{self.path}/{folder}")
            return [""]
        if self.bucket_by:
            # Partition discovery only works under a single root, so store a copy of the partition column in the data.
            output_df = rows.withColumn(f"_{self.bucket_by}", F.col(self.bucket_by))
            writer = output_df.hint("rebalance", self.bucket_by).write.partitionBy(
                self.bucket_by
            )
        else:
            writer = rows.write
        writer.format(self.file_format).options(**_FORMAT_OPTIONS).save(
            f"{self.path}/{folder}"
        )
        return (
            list_subfolders(self.spark, f"{self.path}/{folder}")
            if self.bucket_by
            else [""]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        # limit(0) tells Catalyst that the relation is empty, so it can optimize away joins and unions with it.
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        if not paths:
            return empty_df
        renamed_df = empty_df.toDF(
            *(
                f"_{name}" if name == self.bucket_by else name
                for name in empty_df.columns
            )
        )
        reader = (
            self.spark.read.format(self.file_format)
            .options(**_FORMAT_OPTIONS)
            .schema(renamed_df.schema)
        )
        return reader.load(paths).toDF(*empty_df.columns)


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
