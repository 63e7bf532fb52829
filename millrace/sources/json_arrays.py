"""Split files that each contain a single JSON array of any size into their elements.

Files are chunked at commas, so line breaks aren't required. In isolation, a chunk's nesting depth
is unknown, as is whether it starts inside or outside a string. Each chunk is therefore summarized
for both cases, and three prefix sums resolve its parser state: over quotes, then brackets outside
strings, then commas between elements. With that state, each chunk's elements are extracted and
numbered independently.

A file is accepted only if its entire content is valid JSON.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import exact_json
from millrace.scratch import materialize, measured
from millrace.sizing import ensure_parallelism
from millrace.sources.chunks import (
    CHUNK_KEY,
    list_files,
    read_chunks,
    reassemble_pieces,
    add_preceding_sum,
    join_chunk_states,
)

_WHITESPACE = b" \t\r\n"
_DEPTH_DELTAS = np.zeros(256, np.int64)
_DEPTH_DELTAS[list(b"[{")], _DEPTH_DELTAS[list(b"]}")] = 1, -1
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'[{]},"'))
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
_BYTE_ORDER_MARK_BYTES = 3

_SUMMARY_SCHEMA = "bytes long, quotes long, cases array<struct<rise: long, lowest: long, commas: long>>"
_PART_SCHEMA = (
    "file long, split long, chunk_no long, piece_no long, data binary, is_whole boolean, "
    "is_valid boolean"
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MalformedArrayError(ValueError):
    """Raised when a file is not a single, complete JSON array."""


class SplitArrays(NamedTuple):
    """The input ``files (file, path, is_array)`` and their ``elements (file, record_no, element)``.

    Elements are JSON strings, numbered from 1. They are undefined if ``is_array`` is false.
    """

    files: DataFrame
    elements: DataFrame

    def complete_elements(self) -> DataFrame:
        """Return the elements, or raise ``MalformedArrayError`` if any file isn't a valid array."""
        if malformed_file := self.files.filter("NOT is_array").first():
            raise MalformedArrayError(
                f"{malformed_file.path} is not one complete JSON array."
            )
        return self.elements


def split_arrays(
    spark: SparkSession, path: str, threshold_bytes: int = 0
) -> SplitArrays:
    """Split the arrays in a UTF-8 file or directory, reading only files over ``threshold_bytes``."""
    chunks = read_chunks(
        spark, path, ",", _summarize_chunk, _SUMMARY_SCHEMA, threshold_bytes
    )
    states = add_preceding_sum(chunks.drop("data"), F.col("quotes"), "quotes_before")
    states = states.withColumn("in_string", F.expr("quotes_before % 2"))
    summary = F.col("cases")[F.col("in_string")]
    states = add_preceding_sum(states, summary["rise"], "depth")
    top_level_commas = F.when(
        F.col("depth") + summary["lowest"] == 1, summary["commas"]
    ).otherwise(0)
    states = add_preceding_sum(states, top_level_commas, "elements_before")

    chunks_with_state = join_chunk_states(
        ensure_parallelism(chunks), states, "in_string", "depth", "elements_before"
    )
    parts = materialize(
        chunks_with_state.mapInArrow(_split_chunk_batches, _PART_SCHEMA)
    )
    is_valid = F.arrow_udf(_valid_json_mask, "boolean")("data")
    reassembled = reassemble_pieces(parts.filter("NOT is_whole")).withColumn(
        "is_valid", is_valid
    )
    reassembled = materialize(reassembled)
    elements = reassembled.union(parts.filter("is_whole").select(reassembled.columns))

    # The reader drops a trailing comma at end of file, so detect it by comparing byte counts.
    has_trailing_comma = (F.col("size") - F.col("bytes")).isin(
        1, 1 + _BYTE_ORDER_MARK_BYTES
    )
    has_valid_end = (F.col("depth") == 0) & (
        ~has_trailing_comma | F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    file_stats = (
        states.select("file", "bytes", summary["rise"].alias("rise"))
        .unionByName(elements.select("file", "is_valid"), allowMissingColumns=True)
        .groupBy("file")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("rise").alias("depth"),
            F.count_if(~F.col("is_valid")).alias("faults"),
        )
    )
    is_array = F.coalesce(has_valid_end & (F.col("faults") == 0), F.lit(False)).alias(
        "is_array"
    )
    files = list_files(spark, path, threshold_bytes).join(file_stats, "file", "left")
    return SplitArrays(
        measured(files.select("file", "path", is_array)),
        elements.selectExpr(
            "file", "piece_no + 1 AS record_no", "CAST(data AS string) AS element"
        ),
    )


def _find_structural_chars(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets, bytes and running quote counts for brackets, commas and unescaped quotes.

    Chunks are split at commas, which can't be escaped, so escape sequences never span chunks.
    """
    unescaped = np.frombuffer(
        data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[unescaped])
    chars = unescaped[offsets]
    return offsets, chars, np.cumsum(chars == ord('"'))


def _find_unquoted_commas(
    offsets: np.ndarray, chars: np.ndarray, quote_counts: np.ndarray, in_string: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the offsets and depths of unquoted commas and the final depth, starting at depth 0."""
    is_unquoted = (quote_counts + in_string) % 2 == 0
    depth_deltas = _DEPTH_DELTAS[chars] * is_unquoted
    is_comma = is_unquoted & (chars == ord(","))
    return offsets[is_comma], np.cumsum(depth_deltas)[is_comma], int(depth_deltas.sum())


def _summarize_chunk(data: bytes) -> dict:
    """Summarize a chunk for both initial states: outside and inside a string.

    Only the least nested commas are counted, since no others can separate top-level elements.
    """
    offsets, chars, quote_counts = _find_structural_chars(data)
    cases = []
    for in_string in (0, 1):
        _, depths, depth_delta = _find_unquoted_commas(
            offsets, chars, quote_counts, in_string
        )
        min_depth = int(depths.min()) if len(depths) else 0
        cases.append(
            {
                "rise": depth_delta,
                "lowest": min_depth,
                "commas": int(np.sum(depths == min_depth)),
            }
        )
    return {
        "bytes": len(data),
        "quotes": int(quote_counts[-1]) if len(quote_counts) else 0,
        "cases": cases,
    }


def _split_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            [chunk] = batch[row_index : row_index + 1].to_pylist()
            parts = _split_chunk(chunk["data"], chunk["in_string"], chunk["depth"])
            is_valid, parts = parts is not None, [b""] if parts is None else parts
            part_indices = np.arange(len(parts))
            is_interior = (part_indices > 0) & (part_indices < len(parts) - 1)
            yield pa.record_batch(
                {name: np.full(len(parts), chunk[name]) for name in CHUNK_KEY}
                | {
                    "piece_no": part_indices + chunk["elements_before"],
                    "data": pa.array(parts, pa.binary()),
                    "is_whole": is_interior | (not is_valid),
                    "is_valid": np.full(len(parts), is_valid),
                }
            )


def _split_chunk(data: bytes, in_string: int, depth: int) -> list[bytes] | None:
    """Return a chunk's elements, or ``None`` if malformed. The first and last may be partial."""
    comma_offsets, depths, depth_delta = _find_unquoted_commas(
        *_find_structural_chars(data), in_string
    )
    bounds = [-1, *comma_offsets[depths + depth == 1].tolist(), len(data)]
    opens_array = depth < 1
    closes_array = depth + depth_delta < 1
    if opens_array:
        bounds[0] = len(data) - len(data.lstrip(_WHITESPACE))
    if closes_array:
        bounds[-1] = len(data.rstrip(_WHITESPACE)) - 1
    if (opens_array and not data.startswith(b"[", bounds[0])) or (
        closes_array and not data.startswith(b"]", bounds[-1])
    ):
        return None
    if len(bounds) > 3 and not exact_json.is_valid(
        b"[0" + data[bounds[1] : bounds[-2]] + b"]"
    ):
        return None
    parts = [data[start + 1 : stop] for start, stop in pairwise(bounds)]
    is_empty_array = (
        opens_array
        and closes_array
        and len(parts) == 1
        and not parts[0].strip(_WHITESPACE)
    )
    return [] if is_empty_array else parts


def _valid_json_mask(pieces: pa.Array) -> pa.Array:
    return pa.array(
        [exact_json.is_valid(piece.as_py() or b"") for piece in pieces], pa.bool_()
    )
