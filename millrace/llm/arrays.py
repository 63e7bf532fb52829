"""Utilities for processing batches of text as flat NumPy arrays.

A ragged array is stored as flat values plus ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 2048
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``vocabulary``, and ``offsets`` delimit texts."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashed = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashed[self.codes]


def with_text_columns(
    df: DataFrame, compute: Callable[..., dict], schema: str, *extra_cols: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to the ``text`` column.

    ``compute`` receives about 1 MB of complete texts per call, or a single longer text, plus the
    matching rows of ``extra_cols``. It returns one array per output column. Null texts are passed
    as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def to_struct_array(columns: dict) -> pa.Array:
        arrays = [pa.array(columns[field.name]).cast(field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_batch(*inputs: pa.Array) -> pa.Array:
        bounds = slice_bounds(inputs[0])
        chunks = [
            to_struct_array(compute(*(column[a:b] for column in inputs)))
            for a, b in bounds
        ]
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    computed = F.arrow_udf(compute_batch, struct)(text, *extra_cols)
    return df.withColumns({name: computed[name] for name in struct.names})


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of bounded size."""
    for start, stop in slice_bounds(texts):
        yield texts[start:stop]


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` bounds that slice a string or binary array to limit memory use."""
    _, offsets = flat_bytes(texts)
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + _SLICE_BYTES, "right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + _SLICE_ROWS)
        yield start, stop
        start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and their offsets."""
    binaries = texts.cast(pa.large_binary())
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binaries.offset : binaries.offset + len(binaries) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with one element per segment, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets, treating null lists as empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths.to_numpy())


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_tables_by_key(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Yield one table per distinct key. Batches must be sorted by the integer ``keys`` columns."""
    buffered, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[name].to_numpy() for name in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            key = key_values[start].tolist()
            if buffered and key != current_key:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch[start:stop])
            current_key = key
    if buffered:
        yield pa.Table.from_batches(buffered)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace: space, and tab through carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.indices.to_numpy().astype(np.intp), encoded.dictionary, offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The segments must cover all values."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using SplitMix64."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` 64-bit hashes into one order-sensitive hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    """Convert a bit-packed Arrow boolean array to a NumPy mask."""
    return booleans.to_numpy(zero_copy_only=False)
