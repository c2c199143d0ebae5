"""Helpers for processing text with NumPy and Arrow in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, target_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `target_size` bytes or list elements of `column`.

    Struct columns are measured by their first field.
    """
    for batch in batches:
        bounds = offsets(_lengths(batch.column(column)))
        starts = run_starts(
            bounds[:-1] * round(bounds[-1] / target_size) // (bounds[-1] + 1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def _lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return _lengths(values.flatten()[0])
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(fill_null_texts(values))
    )
    return lengths.fill_null(0).to_numpy()


def add_computed_columns(
    df: DataFrame,
    input_col: str,
    fields_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    target_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `fields_ddl` to `df`. `compute` maps values of `input_col` to one array per new column."""
    added_schema = StructType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    df = df.drop(*added_schema.names)
    input_index = [name.lower() for name in df.columns].index(input_col)

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_index, target_size):
            for field, values in zip(
                arrow_schema, compute(batch.column(input_index)), strict=True
            ):
                batch = batch.append_column(field, pa.array(values, field.type))
            yield batch

    # Arrow functions cannot handle names with dots or backticks, so temporarily use positional column names.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    result_df = positional_df.mapInArrow(
        add_columns, StructType(positional_df.schema.fields + added_schema.fields)
    )
    return result_df.toDF(*df.columns, *added_schema.names)


def fill_null_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings."""
    return (
        texts.cast(pa.string()) if pa.types.is_null(texts.type) else texts
    ).fill_null("")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch. The words of text i are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode the result, so each distinct word is processed only once."""
    token_lists = pc.ascii_split_whitespace(fill_null_texts(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(strings),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lexicographic_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers in lexicographic order.

    NumPy's `sort` is several times faster than `argsort`, so this uses an LSD radix sort. Each pass packs as
    many bits of a row as fit into one integer, together with the row's position, and sorts those integers.
    """
    positions = np.arange(len(columns[0]))
    position_bits = len(positions).bit_length()
    digits, used_bits = [], 63
    for column in reversed(columns):
        bit_width = int(column.max(initial=0)).bit_length()
        bit_offset = 0
        while bit_offset < bit_width:
            if used_bits == 63:
                digits.append(np.zeros_like(positions))
                used_bits = position_bits
            num_bits = min(bit_width - bit_offset, 63 - used_bits)
            digits[-1] |= (
                column
                if num_bits == bit_width
                else column >> bit_offset & (1 << num_bits) - 1
            ) << used_bits
            bit_offset = bit_offset + num_bits
            used_bits = used_bits + num_bits
    order = positions
    for pass_index, digit in enumerate(digits):
        digit = digit[order] if pass_index else digit
        digit |= positions
        digit.sort()
        digit &= (1 << position_bits) - 1
        order = order[digit] if pass_index else digit
    return order
