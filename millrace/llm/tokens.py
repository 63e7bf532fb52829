"""Encode text as token ids using a ``tokenizers`` tokenizer file."""

import json
import os
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from millrace.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each cache slot stores a word and its token ids in two cells, for a total of 48 MiB per worker.
_CACHE_SLOTS = 1 << 20
_CELL_BYTES = 24
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES | 0x20, list(b"abcdefghijklmnopqrstuvwxyz"))
_ENDS_WORD = np.isin(_BYTES, list(b"\n.,;:!?#$%&*"))
# In UTF-8, every Unicode whitespace character starts with one of these bytes.
_MAY_START_SPACE = (_BYTES <= 0x20) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """A serializable tokenizer for Spark tasks. Special token strings are encoded as plain text.

    The tokenizer file is loaded on the driver and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. Byte-level BPE never merges across words, so each distinct word is encoded
    once and stored in a bounded per-worker cache. Other tokenizer types encode each text in full.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.vocabulary_size: int = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._by_word = _supports_word_caching(json.loads(tokenizer.to_str()))
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.vocabulary_size, np.uint16)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        self._shared = spark.sparkContext.broadcast((tokenizer, []))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._by_word:
            words, text_offsets = _pretokenize(texts)
            dict_encoded = words.dictionary_encode()
            encoded = self._encode_words(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        else:
            text_offsets = np.arange(len(texts) + 1)
            encoded = pa.array(
                self._ids([text]).tobytes() for text in texts.to_pylist()
            )
        data, offsets = arrays.flat_bytes(encoded)
        offsets = offsets[text_offsets] // self.id_type.itemsize
        ids = np.insert(data.view(self.id_type), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        _, cache_holder = self._shared.value
        if not cache_holder:
            cache_holder.append(_WordCache())
        encoded = cache_holder[0].recall(words)
        cache_misses = words.filter(encoded.is_null())
        if not len(cache_misses):
            return encoded
        texts = map(bytes.decode, cache_misses.to_numpy(zero_copy_only=False))
        ids = np.concatenate([self._ids(batch) for batch in batched(texts, 128)])
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        _, word_offsets = arrays.flat_bytes(cache_misses)
        encoded_misses = arrays.as_binaries(
            ids, np.searchsorted(token_offsets, word_offsets)
        )
        cache_holder[0].remember(cache_misses, encoded_misses)
        return pc.replace_with_mask(encoded, encoded.is_null(), encoded_misses)

    def _ids(self, segments: Sequence[str]) -> np.ndarray:
        """Encode each text segment independently and return the concatenated token ids."""
        # Spark allocates one core per task, so don't let the library start a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, _ = self._shared.value
        tokenizer.encode_special_tokens = True
        [encoding] = tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)


class _WordCache:
    """A fixed-size cache of token ids for short words. A hash collision evicts the old entry."""

    def __init__(self):
        self._entries = np.zeros((_CACHE_SLOTS, 2, _CELL_BYTES), np.uint8)

    def recall(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, or null on a cache miss."""
        cells, fits = _pack_cells(words)
        entries = self._entries.take(self._slots(cells), axis=0)
        is_hit = fits & (entries[:, 0].view(np.uint64) == cells.view(np.uint64)).all(
            axis=1
        )
        lengths = entries[:, 1, 0]
        payload = entries[:, 1, 1:]
        ids = payload[np.arange(_CELL_BYTES - 1, dtype=np.uint8) < lengths[:, None]]
        return pc.if_else(
            is_hit, arrays.as_binaries(ids, arrays.lengths_to_offsets(lengths)), None
        )

    def remember(self, words: pa.Array, ids: pa.Array) -> None:
        (word_cells, word_fits), (id_cells, ids_fit) = _pack_cells(words), _pack_cells(
            ids
        )
        entries = np.stack([word_cells, id_cells], axis=1)[word_fits & ids_fit]
        slots, first_indices = np.unique(self._slots(entries[:, 0]), return_index=True)
        self._entries[slots] = entries[first_indices]

    @staticmethod
    def _slots(cells: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(cells), np.uint64)
        for lane in cells.view(np.uint64).T:
            hashes = arrays.mix64(hashes ^ lane)
        return (hashes % _CACHE_SLOTS).astype(np.intp)


def _pack_cells(binaries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as length-prefixed, zero-padded cells, and a mask of those that fit."""
    data, offsets = arrays.flat_bytes(binaries)
    lengths = np.minimum(np.diff(offsets), _CELL_BYTES).astype(np.uint8)
    cells = sliding_window_view(np.pad(data, (1, _CELL_BYTES)), _CELL_BYTES)[
        offsets[:-1]
    ]
    cells *= np.arange(_CELL_BYTES, dtype=np.uint8) <= lengths[:, None]
    cells[:, 0] = lengths
    return cells, lengths < _CELL_BYTES


def _supports_word_caching(config: dict) -> bool:
    """Check for plain BPE with a full byte alphabet, no normalizer and the standard split regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(model[name] for name in unsupported_options)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(token["special"] for token in config["added_tokens"])
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with per-text offsets.

    Splits occur only where the byte-level regex is guaranteed to split too: before a space that
    isn't followed by whitespace, and between a letter and punctuation.
    """
    data, offsets = arrays.flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE.take(data[1:])
    is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _ENDS_WORD.take(data[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.as_binaries(data, boundaries), np.searchsorted(boundaries, offsets)
