"""Shuffle numeric columns as compressed messages, each packing many rows into one Spark row.

Shuffling a Spark row costs about 20 bytes and a microsecond, which is too expensive for every token in a
corpus. A packed n-gram takes about four bytes. Spark still handles partitioning, transfer and fault recovery.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertalk.llm.batches import (
    splitmix64,
    expand_ranges,
    run_starts,
    lexicographic_argsort,
)

MESSAGE_SCHEMA = "address long, data binary"

# A sender splits its rows into at most `FAN_OUT` messages. Additional receivers are reached through relay hops,
# which keeps messages large at any scale. Receivers unpack about `MERGE_ROWS` rows at a time.
FAN_OUT = 512
MERGE_ROWS = 1_250_000
RECEIVERS_PER_TASK = 4

Columns = list[np.ndarray]
MessageHandler = Callable[
    [int, Columns | None, Iterator[Columns]], Iterable[pa.RecordBatch]
]

_GOLDEN_RATIO = 0.6180339887
_CONSTANT, _STEPS, _INTEGERS, _FLOATS, _BYTES = range(5)


def pack_columns(columns: Columns) -> bytes:
    """Compress arrays of bytes, doubles or non-negative integers. Integers are split into byte planes.

    Leading columns by which the rows are sorted are delta-encoded: a value is stored as the difference from
    the previous row whenever both rows match in all earlier columns.
    """
    layout, planes, same_prefix = [], [], np.ones(max(len(columns[0]) - 1, 0), bool)
    for column in columns:
        if column.dtype in (np.uint8, np.float64):
            layout += [
                _BYTES if column.dtype == np.uint8 else _FLOATS,
                len(column),
                column.itemsize,
            ]
            planes.append(column)
            continue
        if (column == column[:1]).all():
            layout += [_CONSTANT, len(column), int(column[:1].sum())]
            continue
        column, encoding = column.astype("<i8"), _INTEGERS
        if _INTEGERS not in layout[::3] and len(same_prefix) == len(column) - 1:
            deltas = column[1:] - column[:-1]
            if not (same_prefix & (deltas < 0)).any():
                column[1:] -= column[:-1] * same_prefix
                encoding = _STEPS
                same_prefix = same_prefix & (deltas == 0)
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        layout += [encoding, len(column), width]
        planes += list(column.view(np.uint8).reshape(-1, 8).T[:width].copy())
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=8 + 8 * len(layout) + sum(p.nbytes for p in planes)
    )
    blocks = [
        stream.compress(np.ascontiguousarray(plane))
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in (np.array([len(layout), *layout], "<i8"), *planes)
    ]
    return b"".join(blocks) + stream.flush()


def unpack_columns(packed: bytes) -> Columns:
    """Decompress the output of `pack_columns`. Integers are returned as int64."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    offset = 8 + 8 * int(data[:8].view("<i8")[0])
    columns = []
    is_run_start = None
    for encoding, length, width in data[8:offset].view("<i8").reshape(-1, 3).tolist():
        if encoding == _CONSTANT:
            columns.append(np.broadcast_to(np.int64(width), length))
            continue
        payload = data[offset : offset + length * width]
        offset = offset + length * width
        if encoding in (_FLOATS, _BYTES):
            columns.append(
                payload.copy().view(np.float64) if encoding == _FLOATS else payload
            )
            continue
        values = np.zeros(length, "<i8")
        for byte_index, plane in enumerate(payload.reshape(width, length)):
            values.view(np.uint8)[byte_index::8] = plane
        if encoding == _STEPS:
            is_run_start = (
                np.arange(length) == 0 if is_run_start is None else is_run_start
            )
            starts = np.flatnonzero(is_run_start)
            sums = np.cumsum(values)
            is_run_start |= values != 0
            if len(starts) > 1:
                sums -= np.repeat(
                    sums[starts] - values[starts], np.diff(starts, append=length)
                )
            values = sums
        columns.append(values)
    return columns


def build_message(address: int, columns: Columns) -> pa.RecordBatch:
    """Pack `columns` into a single-row batch with `MESSAGE_SCHEMA`."""
    return pa.record_batch({"address": [address], "data": [pack_columns(columns)]})


def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Columns]]:
    """Yield the address and unpacked columns of each message."""
    for batch in batches:
        for address, data in zip(batch["address"].to_pylist(), batch["data"]):
            yield address, unpack_columns(data.as_buffer())


def concat_columns(parts: Iterable[Columns]) -> Columns:
    """Concatenate the rows of all parts."""
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def argsort_addresses(addresses: np.ndarray) -> np.ndarray:
    """Return a stable argsort of `addresses`. They mostly occur in long runs, so only the runs are sorted."""
    starts = run_starts(addresses)
    run_order = lexicographic_argsort(addresses[starts])
    return expand_ranges(
        starts[run_order], np.diff(starts, append=len(addresses))[run_order]
    )


def post(columns: Columns, num_receivers: int, hop: int = 1) -> pa.RecordBatch:
    """Pack rows into messages routed by the receiver ID in the first column, preserving row order per receiver."""
    num_routes = FAN_OUT**hop
    addresses = (
        columns[0]
        if num_receivers <= num_routes
        else (splitmix64(columns[0]) % num_routes).astype(np.int64)
    )
    if (addresses[1:] < addresses[:-1]).any():
        order = argsort_addresses(addresses)
        addresses, columns = addresses[order], [column[order] for column in columns]
    starts = run_starts(addresses)
    data = [
        pack_columns([column[start:end] for column in columns])
        for start, end in pairwise([*starts, len(addresses)])
    ]
    return pa.record_batch(
        {"address": addresses[starts], "data": pa.array(data, pa.binary())}
    )


def shuffle_messages(
    messages_df: DataFrame,
    num_receivers: int,
    handler: MessageHandler,
    schema,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Shuffle messages to their receivers and call `handler(address, state, incoming)` for each receiver.

    `state` is the receiver's unpacked row of `state_df`, or None. `incoming` yields the rows sent to it in
    bounded batches. The handler's output batches must match `schema`.
    """
    hop = 1
    while FAN_OUT**hop < num_receivers:
        hop += 1
        messages_df = _relay_messages(messages_df, num_receivers, hop)
    tagged_df = messages_df.selectExpr("address", "true AS posted", "data")
    if state_df is not None:
        tagged_df = tagged_df.union(state_df.selectExpr("address", "false", "data"))

    def dispatch_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for address, rows in groupby(_iter_rows(batches), itemgetter(0)):
            state, incoming = None, iter(())
            for is_message, group in groupby(rows, itemgetter(1)):
                if is_message:
                    incoming = _merge_messages(group)
                    break
                state = unpack_columns(next(group)[-1])
            yield from handler(address, state, incoming)

    # Assign consecutive addresses to partitions round-robin, using the upper 32 bits to spread the starting
    # offsets evenly. This keeps the number of receivers per task roughly constant at any scale.
    num_partitions = max(math.ceil(num_receivers / RECEIVERS_PER_TASK), 2)
    partition_expr = f"bigint(shiftright(address, 32) * {_GOLDEN_RATIO * num_partitions}D) + address % {1 << 32}"
    partitioned_df = tagged_df.repartitionById(
        num_partitions, F.expr(f"int(({partition_expr}) % {num_partitions})")
    )
    return partitioned_df.sortWithinPartitions("address", "posted").mapInArrow(
        dispatch_messages, schema
    )


def _relay_messages(messages_df: DataFrame, num_receivers: int, hop: int) -> DataFrame:
    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_iter_rows(batches), itemgetter(0)):
            yield from (
                post(columns, num_receivers, hop) for columns in _merge_messages(rows)
            )

    return (
        messages_df.hint("rebalance", "address")
        .sortWithinPartitions("address")
        .mapInArrow(forward, MESSAGE_SCHEMA)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *keys, data = batch.columns
        yield from zip(
            *(key.to_pylist() for key in keys), (value.as_buffer() for value in data)
        )


def _merge_messages(rows: Iterable[tuple]) -> Iterator[Columns]:
    parts, num_rows = [], 0
    for row in rows:
        parts.append(unpack_columns(row[-1]))
        num_rows += len(parts[-1][0])
        if num_rows >= MERGE_ROWS:
            merged = concat_columns(parts)
            parts = []
            num_rows = 0
            yield merged
    if parts:
        merged, parts = concat_columns(parts), []
        yield merged
