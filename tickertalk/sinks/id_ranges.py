"""Parquet directories range-partitioned by ID, so that lookups can skip irrelevant files.

IDs issued together sort next to each other regardless of magnitude. Files are capped by row count, so ranges are
narrower where IDs are dense and no tuning is needed for a particular ID scheme.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertalk.filesystem import read_text_file, write_text_file

FILE_ROWS = 1_000_000

_RANGES_FILE = "_ranges.json"


def write_ranges(rows: DataFrame, id_column: str, folder: str) -> None:
    """Write rows sorted by ID to a new directory, with an index of each file's min and max sort key."""
    sort_key = _id_sort_key(id_column)
    sorted_df = rows.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
    sorted_df.write.option("maxRecordsPerFile", FILE_ROWS).parquet(folder)
    by_file = (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .groupBy("_metadata.file_name")
    )
    write_text_file(
        rows.sparkSession,
        f"{folder}/{_RANGES_FILE}",
        json.dumps(by_file.agg(F.min(sort_key), F.max(sort_key)).collect()),
    )


def files_holding(
    wanted: DataFrame, id_column: str, folders: Sequence[str]
) -> list[str]:
    """Return the files in `folders` whose range covers an ID in `wanted`, collecting at most two numbers per file."""
    ranges = {
        f"{folder}/{file_name}": (min_key, f"{max_key}\0")
        for folder in folders
        for file_name, min_key, max_key in json.loads(
            read_text_file(wanted.sparkSession, f"{folder}/{_RANGES_FILE}")
        )
    }
    if not ranges:
        return []
    bounds = sorted({bound for key_range in ranges.values() for bound in key_range})
    buckets = (
        wanted.select(_bisect_right(_id_sort_key(id_column), bounds))
        .distinct()
        .collect()
    )
    # Probe with each bucket's lower bound: no other bound separates it from the ID, so both match the same files.
    probes = sorted(bounds[bucket - 1] for (bucket,) in buckets if bucket)
    return [
        path
        for path, (start, end) in ranges.items()
        if bisect_left(probes, start) < bisect_left(probes, end)
    ]


def _id_sort_key(id_column: str) -> Column:
    """Build a length-prefixed sort key so that sequential IDs in any base sort by length first."""
    id_string = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.concat(F.lpad(F.length(id_string).cast("string"), 3, "0"), id_string)


def _bisect_right(value: Column, limits: list[str]) -> Column:
    """Count the entries in sorted `limits` that are less than or equal to `value`, using binary search."""
    bounds = F.from_json(F.lit(json.dumps(limits)), "array<string>")
    steps = F.lit([1 << bit for bit in reversed(range(len(limits).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda count, step: count
        + F.when(F.get(bounds, count + step - 1) <= value, step).otherwise(0),
    )
