"""Byte-level quality classifier: a small convolutional network in NumPy.

Each text is split into overlapping chunks. A chunk's bytes are embedded, convolved with learned
filters and max-pooled. A hidden layer maps the pooled features to a chunk logit, and the mean logit
over all chunks determines the probability that the text is high quality.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.training import Adam, SampleLimits, labelled_sample, sigmoid

CHUNK_BYTES = 128
CHUNK_STRIDE = 120

_FILTER_BYTES = 4
_FILTERS = 24
_EMBEDDING_DIM = 8
_HIDDEN_DIM = 16
_PAD_ID = 256
_POSITIONS = CHUNK_BYTES - _FILTER_BYTES + 1
# Number of chunks convolved at once, chosen so the feature maps fit in the CPU cache.
_BLOCK_CHUNKS = 32
_BATCH_TEXTS = 32
_CHUNKS_PER_TEXT = 4


class QualityNetwork(NamedTuple):
    """Model parameters, ordered from the input layer to the output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def train_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 800,
    seed: int = 0,
) -> QualityNetwork:
    """Train on a bounded sample of documents to predict ``labels (doc_id, quality)`` from ``text``.

    Each step samples chunks from anywhere in the batch's texts. If there are no labels, the
    network always predicts 0.5.
    """
    binary_labels = labels.select("doc_id", (F.col("quality") == 1).alias("label"))
    sample = labelled_sample(documents, binary_labels, limits)
    return fit_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def with_quality_score(documents: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add or replace ``score``, computed from each row's full ``text`` without a shuffle.

    The score is the probability that quality is 1. Null or empty text is scored as a single chunk
    of padding, and duplicate rows get the same score. Empty input produces empty output.
    """
    return arrays.with_text_columns(
        documents, lambda texts: {"score": score_texts(network, texts)}, "score double"
    )


def score_texts(network: QualityNetwork, texts: pa.Array) -> np.ndarray:
    """Return the probability that each text is high quality, using all of its chunks."""
    chunks, offsets = split_into_chunks(texts)
    blocks = np.split(chunks, range(_BLOCK_CHUNKS, len(chunks), _BLOCK_CHUNKS))
    pooled = np.concatenate(
        [_convolve(network, block)[1].max(axis=2).T for block in blocks]
    )
    logits = (_hidden_layer(network, pooled) @ network.output).astype(float)
    return sigmoid(
        arrays.segment_sums(logits, offsets) / np.diff(offsets) + network.output_bias
    )


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks; return the chunks, one per row, and per-text offsets.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    data, byte_offsets = arrays.flat_bytes(texts)
    lengths = np.diff(byte_offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    offsets = arrays.lengths_to_offsets(-(-last_starts // CHUNK_STRIDE) + 1)
    text_idx = arrays.offsets_to_segment_ids(offsets)
    starts = np.minimum(
        (np.arange(len(text_idx)) - offsets[text_idx]) * CHUNK_STRIDE,
        last_starts[text_idx],
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[byte_offsets[text_idx] + starts].astype(np.uint16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = _PAD_ID
    return chunks, offsets


def fit_network(
    texts: pa.Array, targets: np.ndarray, steps: int, seed: int
) -> QualityNetwork:
    """Fit the network by minimising cross-entropy; ``targets`` is true for high-quality texts."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.normal(0, 0.5, (_PAD_ID + 1, _EMBEDDING_DIM)),
        rng.normal(0, 0.15, (_FILTERS, _FILTER_BYTES * _EMBEDDING_DIM)),
        rng.normal(0, 0.1, (_FILTERS, _HIDDEN_DIM)),
        np.zeros(_HIDDEN_DIM),
        np.zeros(_HIDDEN_DIM),
        np.zeros(1),
    ]
    network = QualityNetwork(*(layer.astype(np.float32) for layer in layers))
    if not len(texts):
        return network
    chunks, offsets = split_into_chunks(texts)
    optimiser = Adam(network)
    for learning_rate in np.linspace(0.02, 0, steps, endpoint=False):
        batch_idx = rng.integers(len(texts), size=_BATCH_TEXTS)
        text_idx = np.repeat(batch_idx, _CHUNKS_PER_TEXT)
        batch_chunks = chunks[rng.integers(offsets[text_idx], offsets[text_idx + 1])]
        optimiser.step(
            compute_gradients(network, batch_chunks, targets[batch_idx]), learning_rate
        )
    return network


def compute_gradients(
    network: QualityNetwork, chunks: np.ndarray, targets: np.ndarray
) -> QualityNetwork:
    """Compute the gradients of the mean cross-entropy loss.

    Every text must have the same number of chunks, stored consecutively.
    """
    chunks_per_text = len(chunks) // len(targets)
    windows, feature_maps = _convolve(network, chunks)
    max_idx = feature_maps.argmax(axis=2)
    pooled = np.take_along_axis(feature_maps, max_idx[..., None], axis=2)[..., 0].T
    hidden = _hidden_layer(network, pooled)
    logits = (hidden @ network.output).reshape(-1, chunks_per_text).mean(
        axis=1
    ) + network.output_bias

    grad_chunk_logits = np.repeat(sigmoid(logits) - targets, chunks_per_text) / len(
        chunks
    )
    grad_hidden = np.outer(grad_chunk_logits, network.output) * (1 - hidden**2)
    grad_pooled = network.hidden @ grad_hidden.T
    # Max-pooling propagates the gradient only to each filter's argmax window.
    chunk_idx = np.arange(len(chunks))
    argmax_bytes = sliding_window_view(chunks, _FILTER_BYTES, axis=1)[
        chunk_idx, max_idx
    ]
    flat_idx = argmax_bytes[..., None].astype(np.intp) * _EMBEDDING_DIM + np.arange(
        _EMBEDDING_DIM
    )
    grad_windows = grad_pooled[..., None] * network.filters[:, None]
    grad_embeddings = np.bincount(
        flat_idx.ravel(), grad_windows.ravel(), network.embeddings.size
    )
    return QualityNetwork(
        grad_embeddings.reshape(network.embeddings.shape),
        np.einsum("fc,fcw->fw", grad_pooled, windows[chunk_idx, max_idx]),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_chunk_logits,
        grad_chunk_logits.sum(keepdims=True),
    )


def _convolve(
    network: QualityNetwork, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return embedded ``windows[chunk, position]`` and ``feature_maps[filter, chunk, position]``."""
    width = _FILTER_BYTES * _EMBEDDING_DIM
    embedded = network.embeddings.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, width, axis=1)[:, ::_EMBEDDING_DIM]
    feature_maps = network.filters @ np.ascontiguousarray(windows).reshape(-1, width).T
    return windows, feature_maps.reshape(_FILTERS, len(chunks), _POSITIONS)


def _hidden_layer(network: QualityNetwork, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ network.hidden + network.hidden_bias)
