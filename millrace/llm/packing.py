"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Each document's hashed token counts are randomly projected to a few dimensions, and the Hilbert
index of that point is its sort key. Documents are concatenated in that order and split every
``length`` tokens, so only the final sequence needs padding. Text is tokenized once, and only keys
and counts go through the sort.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.tokens import Encoder
from millrace.llm.training import sigmoid
from millrace.operators.ordering import with_offset, with_exclusive_running_total
from millrace.scratch import materialize
from millrace.sizing import broadcast_if_small

_BUCKETS = 1024
_KEY_BITS = 60
_PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    length: int = 1024,
    end_id: int = 0,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Split ``documents (doc_id, text)`` into pieces that fill sequences of ``length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. Each
    output row is one piece: ``start`` and ``length`` give its token range in the document, ``ids``
    holds the tokens as little-endian 32-bit integers, and ``offset`` is its position in sequence
    ``sequence_id``. Sequences are numbered from 0 in Hilbert order.

    Null or empty text is encoded as just ``end_id``, and long text spans multiple sequences. Every
    row is packed, including rows with a null id. Rows with duplicate ids get a zero-based ``copy``
    index, which leads the sort order to keep copies of a document apart. Ties are broken by id, so
    the result doesn't depend on partitioning. Empty input produces no pieces. Other columns are
    ignored.
    """
    if length < 1:
        raise ValueError("A sequence holds at least one token.")
    projection = np.random.default_rng(seed).normal(size=(_BUCKETS, dimensions))
    vocab_ids = np.arange(max(encoder.vocabulary_size, end_id + 1))
    token_to_bucket = (arrays.mix64(vocab_ids) % _BUCKETS).astype(np.int16)

    def tokenize(texts: pa.Array) -> dict:
        ids, offsets = encoder.encode(texts, end_id)
        return {
            "curve_key": _project_to_hilbert_keys(
                token_to_bucket[ids], offsets, projection
            ),
            "doc_tokens": np.diff(offsets),
            "ids": arrays.as_binaries(ids, offsets),
        }

    schema = "curve_key long, doc_tokens long, ids binary"
    tokenized = materialize(
        arrays.with_text_columns(documents.select("doc_id", "text"), tokenize, schema)
        .drop("text")
        .withColumns(
            {"checksum": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        ),
        compression="zstd",
    )
    keys = tokenized.drop("ids")
    keys = with_exclusive_running_total(
        keys, F.lit(1), ["doc_id"], ["checksum", "row"], "copy"
    )
    positions = with_offset(
        keys, "doc_tokens", ["copy", "curve_key", "doc_id"], "position"
    )
    positions = materialize(positions.select("row", "copy", "position"))
    positioned = tokenized.join(broadcast_if_small(positions), "row").select(
        F.col("doc_id").cast("long"), "copy", "position", "ids"
    )
    id_type = encoder.id_type

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in arrays.slice_bounds(batch["ids"]):
                yield _split_into_pieces(batch[start:stop], id_type, length)

    return positioned.mapInArrow(split_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per training sequence.

    ``ids`` is padded to ``length``, and ``n_tokens`` counts the non-padding tokens. ``doc_ids`` and
    ``offsets`` mark where each piece starts, for masking cross-document attention.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    padding = F.lit(pad_id.to_bytes(4, "little"))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.call_function("rpad", token_ids, F.lit(4 * length), padding).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of grid coordinates (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the key.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _project_to_hilbert_keys(
    buckets: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    lengths = np.diff(offsets)
    flat_idx = arrays.offsets_to_segment_ids(offsets) * _BUCKETS + buckets
    counts = np.bincount(flat_idx, minlength=len(lengths) * _BUCKETS).reshape(
        -1, _BUCKETS
    )
    # Square roots of the relative frequencies form a unit vector and down-weight common tokens.
    points = np.sqrt(counts / lengths[:, None]) @ projection
    bits = _KEY_BITS // projection.shape[1]
    return hilbert_keys(sigmoid(points) * ((1 << bits) - 1), bits)


def _split_into_pieces(
    batch: pa.RecordBatch, id_type: np.dtype, length: int
) -> pa.RecordBatch:
    data, byte_offsets = arrays.flat_bytes(batch["ids"])
    doc_tokens = np.diff(byte_offsets) // id_type.itemsize
    doc_starts = batch["position"].to_numpy()
    doc_stops = doc_starts + doc_tokens
    piece_counts = (doc_stops - 1) // length - doc_starts // length + 1
    sequence_ids = arrays.ranges(doc_starts // length, piece_counts)
    doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
    piece_starts = np.maximum(sequence_ids * length, doc_starts[doc_idx])
    lengths = np.minimum((sequence_ids + 1) * length, doc_stops[doc_idx]) - piece_starts
    ids = arrays.as_binaries(
        data.view(id_type).astype("<u4"), arrays.lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "copy": batch["copy"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % length,
            "ids": ids.cast(pa.binary()),
        }
    )
