"""Jaccard similarity of shingle sets, and task-local matching within a block of bounded size."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from millrace.llm import arrays


class SimilarityConfig(NamedTuple):
    """Similarity threshold and sketch settings for near-duplicate detection.

    ``miss_chance`` bounds the sketches' false-negative rate for a pair exactly at the threshold.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-6

    def least_matches(self) -> int:
        """Return the minimum matches to require in a full union sketch, given ``miss_chance``."""
        size, p = self.sketch_size, self.threshold
        binomial_pmf = (
            math.comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf)))

    def is_reached(self, overlap, total_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator


class ComparisonBlock(NamedTuple):
    """Sorted sets with their current cluster labels in ``classes``.

    Each query set (flagged in ``seeks``) is compared with all candidates (flagged in ``hosts``).
    """

    values: np.ndarray
    offsets: np.ndarray
    classes: np.ndarray
    seeks: np.ndarray
    hosts: np.ndarray


def find_spanning_edges(
    block: ComparisonBlock, config: SimilarityConfig, min_matches: int
) -> Iterator[tuple[int, int]]:
    """Yield similar pairs that form a spanning forest over the block's clusters.

    Two clusters aren't compared again once merged. Other pairs must pass three filters in order:
    an overlap bound based on non-unique values, the union-sketch estimate, and the exact test.
    """
    sizes = np.diff(block.offsets)
    clusters = block.classes.copy()
    is_candidate = block.hosts.copy()
    sketches = _BottomKSketches(block, config.sketch_size)
    delta_sets = _DeltaEncodedSets(block)
    for query in np.flatnonzero(block.seeks):
        is_candidate[query] = False
        max_overlap = np.minimum(delta_sets.shared, delta_sets.shared[query])
        can_match = config.is_reached(max_overlap, sizes + sizes[query])
        candidates = np.flatnonzero(
            is_candidate & can_match & (clusters != clusters[query])
        )
        if len(candidates):
            candidates = candidates[
                sketches.estimates(query, candidates) * config.sketch_size
                >= min_matches
            ]
        if len(candidates):
            overlaps = delta_sets.overlaps(query)[candidates]
            candidates = candidates[
                config.is_reached(overlaps, sizes[candidates] + sizes[query])
            ]
            matched_clusters, first_indices = np.unique(
                clusters[candidates], return_index=True
            )
            clusters[np.isin(clusters, matched_clusters)] = clusters[query]
            yield from ((query, match) for match in candidates[first_indices])


class _BottomKSketches:
    """Bottom-k sketches: the smallest values of each set, stored as the rows of a matrix."""

    def __init__(self, block: ComparisonBlock, size: int):
        indices = block.offsets[:-1, None] + np.arange(size)
        self._is_held = indices < block.offsets[1:, None]
        self._values = block.values.take(indices, mode="clip")

    def estimates(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of each union sketch found in both sets."""
        query_sketch = self._values[query, self._is_held[query]]
        candidate_sketches = self._values[candidates]
        is_valid = self._is_held[candidates]
        size = candidate_sketches.shape[1]
        query_ranks = np.searchsorted(query_sketch, candidate_sketches)
        is_common = is_valid & (
            query_sketch.take(query_ranks, mode="clip") == candidate_sketches
        )
        cumulative_common = np.cumsum(is_common, axis=1)
        is_in_union_sketch = (
            np.arange(size) + query_ranks - (cumulative_common - 1) < size
        )
        union_size = np.minimum(
            len(query_sketch) + is_valid.sum(axis=1) - cumulative_common[:, -1], size
        )
        return (is_common & is_in_union_sketch).sum(axis=1) / union_size


class _DeltaEncodedSets:
    """Sets encoded as removals from and additions to a core of values present in most of them.

    Near duplicates have small deltas, so an inverted index over the deltas gives exact overlaps
    cheaply.
    """

    def __init__(self, block: ComparisonBlock):
        num_sets = len(block.classes)
        set_ids = arrays.offsets_to_segment_ids(block.offsets)
        _, codes, frequencies = np.unique(
            block.values, return_inverse=True, return_counts=True
        )
        is_core = (frequencies > 1) & (2 * frequencies > num_sets)
        is_shared = frequencies[codes] > 1
        in_core = is_core[codes]
        self.shared = arrays.segment_sums(is_shared, block.offsets)

        is_missing = np.ones((num_sets, is_core.sum()), bool)
        is_missing[set_ids[in_core], (np.cumsum(is_core) - 1)[codes[in_core]]] = False
        self._core_size = is_missing.shape[1]
        self._lacking = is_missing.sum(axis=1)
        (missing_rows, missing_cols), is_added = (
            np.nonzero(is_missing),
            is_shared & ~in_core,
        )
        delta_set_ids = np.concatenate([missing_rows, set_ids[is_added]])
        delta_codes = np.concatenate(
            [np.flatnonzero(is_core)[missing_cols], codes[is_added]]
        )
        self._of_set = _lists(delta_codes, delta_set_ids, num_sets)
        self._of_value = _lists(delta_set_ids, delta_codes, len(frequencies))

    def overlaps(self, query: int) -> np.ndarray:
        """Return the intersection size of the ``query`` set with each other set."""
        (codes, starts), (set_ids, offsets) = self._of_set, self._of_value
        query_codes = codes[starts[query] : starts[query + 1]]
        postings = set_ids[
            arrays.ranges(
                offsets[query_codes], offsets[query_codes + 1] - offsets[query_codes]
            )
        ]
        delta_overlaps = np.bincount(postings, minlength=len(self._lacking))
        return self._core_size - self._lacking - self._lacking[query] + delta_overlaps


def _lists(
    items: np.ndarray, keys: np.ndarray, num_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    return items[np.argsort(keys)], arrays.lengths_to_offsets(
        np.bincount(keys, minlength=num_keys)
    )
