"""Readers and writers for UTF-8 text files: MEDLINE responses, JSON arrays and SQL scripts.

A single JSON array or SQL statement can't be written by multiple tasks, so output is a folder of
self-contained files of bounded size. Writers fail if the folder already exists.
"""

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import medline
from millrace.scratch import materialize
from millrace.sources import chunks
from millrace.sources.json_arrays import split_arrays

# Files up to this size are read by a single task; larger files are split across tasks.
WHOLE_FILE_BYTES = 16 << 20

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_EMPTY_LINE = re.compile(rb"\n\r?(?=\n|\Z)")

# Pickle by value so executors can run the empty-line search without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_medline_files(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a folder of MEDLINE responses, one per file, in the ``citation_fetches`` format.

    ``fetch_id`` is a hash of the file path, so it is stable when other files are added. A file
    larger than ``whole_file_bytes`` is split across tasks and returned as multiple rows, each
    with its record offset in ``records_before``.
    """
    fetches = _read_small_files(spark, folder, whole_file_bytes).select(
        chunks.input_file_id().alias("fetch_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        _text_without_bom().alias("medline"),
        F.lit(0).cast("long").alias("records_before"),
    )
    large_files = chunks.list_files(spark, folder, whole_file_bytes)
    if large_files.isEmpty():
        return fetches
    record_groups = _read_record_groups(spark, folder, whole_file_bytes).join(
        large_files, "file"
    )
    fetched_at = F.col("modified").cast("timestamp_ntz")
    return fetches.union(
        record_groups.select("file", fetched_at, "medline", "records_before")
    )


def read_keyword_files(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read a folder of JSON exports in the ``keyword_files`` format, using file paths as IDs.

    A file larger than ``whole_file_bytes`` is split across tasks and returned as single-element
    arrays, each with its record offset in ``records_before``. Such a file is flagged as
    ``refused`` if it is not exactly one complete array.
    """
    exports = _read_small_files(spark, folder, whole_file_bytes).select(
        F.col("_metadata.file_path").alias("file_id"),
        _text_without_bom().alias("content"),
        F.lit(0).cast("long").alias("records_before"),
        F.lit(False).alias("refused"),
    )
    if chunks.list_files(spark, folder, whole_file_bytes).isEmpty():
        return exports
    split = split_arrays(spark, folder, whole_file_bytes)
    singleton_array = F.concat(F.lit("["), "element", F.lit("]"))
    elements = split.elements.join(split.files.filter("is_array"), "file")
    valid_df = elements.select(
        "path", singleton_array, F.col("record_no") - 1, F.lit(False)
    )
    return exports.union(valid_df).union(
        split.files.filter("NOT is_array").select(
            "path", F.lit(None), F.lit(0), F.lit(True)
        )
    )


def write_json_arrays(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as files that each contain one JSON array of objects.

    Writing one file per Arrow batch bounds the file size without a shuffle.
    """

    def concat_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = None
        for batch in batches:
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(batch)], batch[0]), ",\n"
            )
            yield pa.record_batch({"objects": joined})
        # Partition 0 always writes a file, which must be valid JSON even when there are no rows.
        if joined is None and TaskContext.get().partitionId() == 0:
            yield pa.record_batch({"objects": [""]})

    objects = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("object")
    )
    arrays = objects.mapInArrow(concat_objects, "objects string")
    arrays = arrays.select(F.concat(F.lit("["), "objects", F.lit("]")))
    arrays.write.option("maxRecordsPerFile", 1).text(folder)


def read_json_arrays(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a folder of JSON array files as one row per element, failing on malformed files."""
    df = spark.read.schema(schema).json(folder, multiLine=True, mode="FAILFAST")
    if chunks.list_files(spark, folder, whole_file_bytes).isEmpty():
        return df
    parsed = F.from_json("element", df.schema, {"mode": "FAILFAST"}).alias("row")
    split_df = (
        split_arrays(spark, folder, whole_file_bytes).complete_elements().select(parsed)
    )
    return df.filter(F.col("_metadata.file_size") <= whole_file_bytes).union(
        split_df.select("row.*")
    )


def write_sql_script(statements: DataFrame, folder: str) -> None:
    """Write ``sql_text`` statements so that file name order matches ``batch_no`` order."""
    # Strip the trailing newline because the text writer appends one to each row.
    text = F.left("sql_text", F.length("sql_text") - 1)
    statements.orderBy("batch_no").select(text).write.text(folder)


def _read_small_files(spark: SparkSession, folder: str, max_bytes: int) -> DataFrame:
    return spark.read.text(folder, wholetext=True).filter(
        F.col("_metadata.file_size") <= max_bytes
    )


def _text_without_bom() -> Column:
    return F.regexp_replace("value", _BYTE_ORDER_MARK, "")


def _read_record_groups(
    spark: SparkSession, folder: str, threshold_bytes: int
) -> DataFrame:
    """Split each chunk at its first and last empty line, and compute each piece's record offset."""
    chunks_df = chunks.read_chunks(
        spark, folder, "\n", _find_outer_empty_lines, "gaps array<int>", threshold_bytes
    )
    piece_offsets = chunks.add_preceding_sum(
        chunks_df.drop("data"), F.size("gaps"), "first_piece"
    )
    boundaries = F.concat(F.array(F.lit(0)), "gaps", F.array(F.octet_length("data")))
    start = boundaries[F.col("part")]
    stop = boundaries[F.col("part") + 1]
    parts = (
        chunks.join_chunk_states(chunks_df, piece_offsets, "first_piece")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.size("gaps"))))
        .select(
            *chunks.CHUNK_KEY,
            F.expr("first_piece + part").alias("piece_no"),
            F.substring("data", start + 1, stop - start).alias("data"),
            (F.col("part") == 1).alias("is_whole"),
        )
    )
    reassembled_df = chunks.reassemble_pieces(parts.filter("NOT is_whole"))
    too_long_error = F.raise_error("A block of tagged text is too long to be a record.")
    text = F.concat(
        F.coalesce(F.col("data").cast("string"), too_long_error), F.lit("\n")
    )
    record_groups = materialize(
        reassembled_df.union(parts.filter("is_whole").select(reassembled_df.columns))
        .select("file", "piece_no", text.alias("medline"))
        .withColumn("records", F.size(medline.records("medline")))
    )
    piece_key = ["file", "piece_no"]
    record_offsets = chunks.add_preceding_sum(
        record_groups.drop("medline"), F.col("records"), "records_before", piece_key
    )
    return chunks.join_chunk_states(
        record_groups, record_offsets, "records_before", key=piece_key
    )


def _find_outer_empty_lines(data: bytes) -> dict:
    offsets = [match.start() for match in _EMPTY_LINE.finditer(data)]
    return {"gaps": offsets[:1] + offsets[-1:]}
