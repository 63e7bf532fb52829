"""Read files of any size in parallel as consecutive byte chunks.

Spark assigns each task a file split, on any supported file system, and aligns the split boundaries
to the next separator. Each task buffers its input into chunks and summarizes each one. The state a
chunk needs from preceding chunks is then a prefix sum over the summaries, and only the fragments of
records that span chunks are shuffled for reassembly.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.ordering import with_exclusive_running_total
from millrace.scratch import materialize, materialize_if_large, measured
from millrace.sizing import hint_hash_join

# A chunk is identified by its file ID, split offset and index within the split.
CHUNK_KEY = ("file", "split", "chunk_no")
CHUNK_BYTES = 1 << 20
# Maximum size of a record that can be stored in a single row.
MAX_PIECE_BYTES = 1 << 29

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def input_file_id() -> Column:
    """Return a numeric ID for each row's source file. Only valid in a file scan."""
    return F.xxhash64("_metadata.file_path")


def list_files(spark: SparkSession, path: str, threshold_bytes: int = 0) -> DataFrame:
    """List files over ``threshold_bytes``: ``file`` ID, ``path``, ``size`` and ``modified`` time."""
    files = spark.read.format("binaryFile").load(path)
    return files.where(F.col("_metadata.file_size") > threshold_bytes).select(
        input_file_id().alias("file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
    )


def read_chunks(
    spark: SparkSession,
    path: str,
    separator: str,
    summarize: Callable[[bytes], dict],
    summary_ddl: str,
    threshold_bytes: int = 0,
) -> DataFrame:
    """Materialize each chunk's ``data`` with the ``summary_ddl`` columns computed by ``summarize``.

    Every chunk except a file's first starts with the single-byte ``separator``. Concatenating the
    chunks reproduces the file, minus any byte order mark and any separator in its last byte.
    """
    schema = StructType.fromDDL(
        f"file long, split long, chunk_no long, data binary, {summary_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)
    chunk_bytes = CHUNK_BYTES

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_id, split), parts in iter_file_splits(batches, separator):
            for chunk_no, data in enumerate(buffer_parts(parts, chunk_bytes)):
                row = dict(
                    zip(CHUNK_KEY, (file_id, split, chunk_no)),
                    data=data,
                    **summarize(data),
                )
                yield pa.RecordBatch.from_pylist([row], arrow_schema)

    segments = read_delimited_bytes(spark, path, separator, threshold_bytes)
    return materialize(segments.mapInArrow(build_chunks, schema))


def read_delimited_bytes(
    spark: SparkSession, path: str, separator: str, threshold_bytes: int = 0
) -> DataFrame:
    """Read delimited byte segments for ``iter_file_splits``. Order matters, so don't shuffle."""
    segments = spark.read.text(path, lineSep=separator)
    return segments.where(F.col("_metadata.file_size") > threshold_bytes).select(
        input_file_id().alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary"),
    )


def iter_file_splits(
    batches: Iterator[pa.RecordBatch], separator: str
) -> Iterator[tuple[tuple[int, int], Iterator[bytes]]]:
    """Yield each ``(file, split)`` in a task and an iterator of its bytes, separators restored."""

    def iter_parts() -> Iterator[tuple[tuple[int, int], bytes]]:
        previous_key = None
        for batch in filter(len, batches):
            files = batch["file"].to_numpy()
            splits = batch["split"].to_numpy()
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1]))
                + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                split_key = int(files[start]), int(splits[start])
                segments = pa.ListArray.from_arrays(
                    [start, stop], batch["value"].cast(pa.binary())
                )
                is_file_start = split_key != previous_key and split_key[1] == 0
                prefix = b"" if is_file_start else separator.encode()
                yield split_key, prefix + pc.binary_join(segments, separator.encode())[
                    0
                ].as_py()
                previous_key = split_key

    for split_key, group in groupby(iter_parts(), itemgetter(0)):
        yield split_key, map(itemgetter(1), group)


def buffer_parts(parts: Iterator[bytes], min_bytes: int) -> Iterator[bytes]:
    """Concatenate parts into chunks of at least ``min_bytes``; the last chunk may be smaller."""
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += len(part)
        if buffered_bytes >= min_bytes:
            yield b"".join(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield b"".join(buffer)


def add_preceding_sum(
    chunks: DataFrame, value: Column, output_col: str, key: Sequence[str] = CHUNK_KEY
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` over the chunks of each file."""
    return materialize_if_large(
        with_exclusive_running_total(chunks, value, key[:1], key[1:], output_col)
    )


def join_chunk_states(
    chunks: DataFrame, states: DataFrame, *columns: str, key: Sequence[str] = CHUNK_KEY
) -> DataFrame:
    """Join ``columns`` from ``states`` onto the chunks, without shuffling the chunks if possible."""
    return chunks.join(
        hint_hash_join(measured(states.select(*key, *columns))), list(key)
    )


def reassemble_pieces(fragments: DataFrame) -> DataFrame:
    """Concatenate ``data`` per file and ``piece_no``; null if it exceeds ``MAX_PIECE_BYTES``."""
    record_key = ["file", "piece_no"]
    fits_row = (
        F.sum(F.octet_length("data")).over(Window.partitionBy(record_key))
        <= MAX_PIECE_BYTES
    )
    fragment = F.when(
        F.col("fits"),
        F.struct(*CHUNK_KEY[1:], F.col("data").cast("string").alias("data")),
    )
    concatenated = F.array_join(
        F.sort_array(F.collect_list(fragment))["data"], ""
    ).cast("binary")
    record_data = F.when(F.bool_and("fits"), concatenated).alias("data")
    return fragments.withColumn("fits", fits_row).groupBy(record_key).agg(record_data)
