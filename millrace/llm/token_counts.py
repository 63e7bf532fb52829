"""Count the tokens of each document in flat token files that have no index.

These files contain only fixed-width token ids, with a separator id after each document. Spark's
built-in reader splits them into blocks, so any storage that Spark supports works. It splits on a
delimiter byte that isn't in the separator but may fall inside another id, so each task searches its
blocks at every byte alignment. A prefix scan over per-block summaries then selects the correct
alignment, numbers the documents, and finds the start of documents that span block boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm import arrays
from millrace.llm.tokens import Encoder
from millrace.scratch import materialize, measured
from millrace.sizing import hint_hash_join
from millrace.sources.chunks import (
    CHUNK_KEY,
    read_delimited_bytes,
    buffer_parts,
    list_files,
    iter_file_splits,
)

_BLOCK_BYTES = 8 << 20
# The reader treats these bytes at the start of a file as a byte order mark and strips them.
_UTF8_BOM = b"\xef\xbb\xbf"
_BLOCK_MATCHES_SCHEMA = (
    "file long, split long, chunk_no long, bytes long, "
    "counts array<int>, lasts array<int>, matches array<array<int>>"
)


def write_token_files(
    documents: DataFrame, encoder: Encoder, output_dir: str, separator_id: int
) -> None:
    """Write each partition's texts, in order, as one flat file of token ids in a new directory.

    A null or empty text becomes an empty document. Encoded texts must not contain the separator.
    """
    separator = np.array(separator_id, encoder.id_type).tobytes()

    def tokenize(texts: pa.Array) -> dict:
        return {"ids": arrays.as_binaries(*encoder.encode(texts, separator_id))}

    tokenized = arrays.with_text_columns(
        documents.select("text"), tokenize, "ids binary"
    )
    # The text writer copies bytes verbatim and appends the separator to each row as lineSep.
    payload = F.substring("ids", 1, F.octet_length("ids") - len(separator)).cast(
        "string"
    )
    writer = tokenized.select(payload).write.option("encoding", "ISO-8859-1")
    writer.text(output_dir, lineSep=separator.decode("ISO-8859-1"))


def count_document_tokens(
    spark: SparkSession, path: str, separator_id: int, id_type: str = "<u2"
) -> DataFrame:
    """Return one row per document in the uncompressed files of a directory or glob pattern.

    ``document_no`` is 0-based within each file ``path``. A document begins at token offset
    ``start`` and has ``n_tokens`` ids, excluding its separator. Adjacent separators delimit an
    empty document, long documents may span blocks, and duplicates are counted separately. Ids after
    a file's last separator form a document with ``terminated`` set to false.

    Empty files and directories produce no rows. A file that ends mid-id raises an error.
    """
    width = np.dtype(id_type).itemsize
    block_matches = materialize(
        _search_blocks(spark, path, np.array(separator_id, id_type))
    )
    files = list_files(spark, path)
    block_states = measured(
        _prefix_scan(block_matches.drop("matches").join(files, "file"), width)
    )

    ends = F.expr(f"transform(matches[alignment], at -> (offset + at) div {width})")
    start = F.coalesce(F.get("ends", F.col("place") - 1), "end_before") + 1
    terminated = (
        block_matches.join(hint_hash_join(block_states), list(CHUNK_KEY))
        .withColumn("ends", ends)
        .select("*", F.posexplode("ends").alias("place", "end"))
        .select(
            "path",
            F.expr("documents_before + place").alias("document_no"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            F.lit(True).alias("terminated"),
        )
    )
    unterminated = block_states.where(
        "is_last AND tail_start < file_tokens"
    ).selectExpr(
        "path", "documents_so_far", "tail_start", "file_tokens - tail_start", "false"
    )
    return terminated.union(unterminated)


def _search_blocks(spark: SparkSession, path: str, separator: np.ndarray) -> DataFrame:
    """Return the byte offsets, count and last offset of ``matches`` per block and alignment."""
    width = separator.itemsize
    schema = StructType.fromDDL(_BLOCK_MATCHES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    delimiter = next(
        chr(byte) for byte in range(ord("\n"), 128) if byte not in separator.tobytes()
    )

    def summarize_block(data: bytes, prefix: bytes) -> dict:
        padded, matches = prefix + data, []
        for alignment in range(width):
            start = min((alignment + len(prefix)) % width, len(padded))
            ids = np.frombuffer(
                padded, separator.dtype, (len(padded) - start) // width, start
            )
            offsets = np.flatnonzero(ids == separator) * width + start - len(prefix)
            matches.append(offsets.tolist())
        last_offsets = [
            match_offsets[-1] if match_offsets else None for match_offsets in matches
        ]
        counts = list(map(len, matches))
        return {
            "bytes": len(data),
            "counts": counts,
            "lasts": last_offsets,
            "matches": matches,
        }

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, split), parts in iter_file_splits(batches, delimiter):
            for chunk_no, data in enumerate(buffer_parts(parts, _BLOCK_BYTES)):
                summary = summarize_block(
                    data, _UTF8_BOM if split == chunk_no == 0 else b""
                )
                row = dict(zip(CHUNK_KEY, (file, split, chunk_no)), **summary)
                yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return read_delimited_bytes(spark, path, delimiter).mapInArrow(
        search_partition, schema
    )


def _prefix_scan(summaries: DataFrame, width: int) -> DataFrame:
    """Compute each block's byte offset, alignment and running document counts within its file.

    The per-file window stays small: even a terabyte file has only 120,000 summaries.
    """
    file_window = Window.partitionBy("file").orderBy(*CHUNK_KEY[1:])
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # Apart from a stripped BOM, the only unread byte is a delimiter at the very end of a file.
    unread_bytes = F.col("size") - F.sum("bytes").over(Window.partitionBy("file"))
    bom_bytes = F.when(unread_bytes > 1, len(_UTF8_BOM)).otherwise(0)
    file_tokens = F.when(
        F.col("size") % width == 0, F.expr(f"size div {width}")
    ).otherwise(
        F.raise_error(F.concat("path", F.lit(" ends in the middle of a token id.")))
    )
    n_separators = F.expr("counts[alignment]")
    last_end = F.expr(f"(offset + lasts[alignment]) div {width}")
    return (
        summaries.withColumn(
            "offset", bom_bytes + F.zeroifnull(F.sum("bytes").over(preceding))
        )
        .withColumn("alignment", F.pmod(-F.col("offset"), F.lit(width)))
        .select(
            *CHUNK_KEY,
            "path",
            "offset",
            "alignment",
            file_tokens.alias("file_tokens"),
            F.zeroifnull(F.sum(n_separators).over(preceding)).alias("documents_before"),
            F.coalesce(F.max(last_end).over(preceding), F.lit(-1)).alias("end_before"),
            F.sum(n_separators).over(file_window).alias("documents_so_far"),
            F.zeroifnull(F.max(last_end).over(file_window) + 1).alias("tail_start"),
            F.lead("file").over(file_window).isNull().alias("is_last"),
        )
    )
