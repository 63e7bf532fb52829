"""Recompression (Jeż, 2015): iteratively replace runs and pairs of symbols with new symbols.

Run compression replaces each run of a symbol with a new symbol. Pair compression partitions the
symbols into left and right sets and replaces each adjacent left-right pair. A new symbol's id is a
hash of its children, and its partition is a hash of its id and the step number, so all tasks agree
on both without sharing a dictionary.

The parsing is locally consistent: each replacement depends only on a symbol's neighbours. A window
of words is therefore parsed the same way wherever it occurs, except for one symbol or run at each
boundary per step. The remaining symbols form the window's interior. Its anchor is the interior
symbol, from any step, that is long enough to make chance matches unlikely and covers the most
windows. Identical windows have identical anchors.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import mix64

# Pair compression removes only a quarter of the symbols, so repeat it after each run compression.
_STEPS_PER_PHASE = 4
_WINDOWS_PER_BATCH = 1 << 15
# Symbols spanning at least this many words tie on length during anchor selection.
_ANCHOR_LENGTH_CAP = 7
_LENGTH_SHIFT, _REACH_SHIFT = 61, 55


class _Symbols(NamedTuple):
    """Symbols in text order. Each is interior to the windows starting in ``[first, last]``."""

    name: np.ndarray
    words: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indices: np.ndarray) -> "_Symbols":
        return _Symbols(*(column[indices] for column in self))


def window_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of each window of ``width`` word hashes, based only on its content."""
    starts = range(0, len(word_hashes) - width + 1, _WINDOWS_PER_BATCH)
    batches = [
        _compute_anchors(word_hashes[i : i + _WINDOWS_PER_BATCH + width - 1], width)
        for i in starts
    ]
    return np.concatenate([np.zeros(0, np.uint64), *batches])


def anchor_word_counts(anchors: np.ndarray) -> np.ndarray:
    """Return the number of words each anchor spans, capped at seven."""
    return anchors >> np.uint64(_LENGTH_SHIFT)


def _compute_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = len(word_hashes) - width + 1
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = _Symbols(
        word_hashes, np.ones_like(positions), positions - width + 1, positions
    )
    candidates = [symbols]
    for step in count():
        if len(symbols.name) < 2:
            break
        is_run_step = step % _STEPS_PER_PHASE == 0
        symbols, is_new = (
            _compress_runs(symbols) if is_run_step else _compress_pairs(symbols, step)
        )
        is_interior = symbols.first <= symbols.last
        candidates.append(symbols.take(np.flatnonzero(is_new & is_interior)))
        symbols = symbols.take(np.flatnonzero(is_interior))
    return _select_window_anchors(
        _Symbols(*map(np.concatenate, zip(*candidates))), n_windows, width
    )


def _compress_runs(symbols: _Symbols) -> tuple[_Symbols, np.ndarray]:
    """Replace each run with one symbol; return the symbols and a mask of the new ones.

    A run is only known to be complete in windows that contain both of its neighbours.
    """
    boundaries = np.flatnonzero(symbols.name[1:] != symbols.name[:-1]) + 1
    starts, stops = boundaries[:-1], boundaries[1:]
    lengths = (stops - starts).astype(np.int32)
    ids = symbols.name[starts]
    is_run = lengths > 1
    ids[is_run] = mix64(ids[is_run] ^ mix64(lengths[is_run]))
    word_counts = symbols.words[starts] * lengths
    return (
        _Symbols(ids, word_counts, symbols.first[stops], symbols.last[starts - 1]),
        is_run,
    )


def _compress_pairs(symbols: _Symbols, step: int) -> tuple[_Symbols, np.ndarray]:
    """Merge adjacent left-right pairs; return the symbols and a mask of the new ones.

    Merging depends on the next symbol for a left symbol, and on the previous one for a right symbol.
    """
    is_left = mix64(symbols.name + np.uint64(step)).view(np.int64) < 0
    is_pair = np.append(is_left[:-1] & ~is_left[1:], False)
    keep_mask = np.append(is_left[0], ~is_pair[:-1])
    keep_mask[-1] &= ~is_left[-1]
    keep_idx = np.flatnonzero(keep_mask)
    ids = symbols.name[keep_idx]
    word_counts = symbols.words[keep_idx]
    is_new = is_pair[keep_idx]
    pair_idx = np.flatnonzero(is_new)
    ids[pair_idx] = mix64(mix64(ids[pair_idx]) + symbols.name[keep_idx[pair_idx] + 1])
    word_counts[pair_idx] += symbols.words[keep_idx[pair_idx] + 1]
    right_idx = keep_idx + is_left[keep_idx]
    return (
        _Symbols(
            ids, word_counts, symbols.first[right_idx], symbols.last[right_idx - 1]
        ),
        is_new,
    )


def _select_window_anchors(symbols: _Symbols, n_windows: int, width: int) -> np.ndarray:
    """Return each window's maximum ``(length, reach, id)`` symbol, bit-packed into one integer.

    Reach measures how many windows a symbol is interior to, scaled to six bits.
    """
    length = np.minimum(symbols.words, _ANCHOR_LENGTH_CAP).astype(np.uint64)
    reach = ((symbols.last - symbols.first) * 64 // width).astype(np.uint64)
    packed = (
        length << _LENGTH_SHIFT
        | reach << _REACH_SHIFT
        | symbols.name >> (64 - _REACH_SHIFT)
    )
    first = np.maximum(symbols.first, 0)
    last = np.minimum(symbols.last, n_windows - 1)
    # Reverse sparse table: cover each range with two power-of-two spans, then push maxima down.
    level = np.frexp(last - first + 1)[1] - 1
    table = np.zeros((width.bit_length(), n_windows), np.uint64)
    for start in (first, last + 1 - (1 << level)):
        np.maximum.at(
            table.reshape(-1), (level * n_windows + start).astype(np.intp), packed
        )
    for lower_level in reversed(range(len(table) - 1)):
        half = 1 << lower_level
        upper = table[lower_level + 1]
        lower = table[lower_level]
        np.maximum(lower, upper, out=lower)
        np.maximum(lower[half:], upper[:-half], out=lower[half:])
    return table[0]
