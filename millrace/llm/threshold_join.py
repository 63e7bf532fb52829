"""Exact inner-product search with threshold joins, based on L2AP (Anastasiu and Karypis, 2014).

Anchors are joined to rows in tiles of bounded size. Each tile sorts the dimensions by their sum of
squares and indexes only a prefix of each row, omitting any suffix whose norm is too small to reach
the threshold. Scores are accumulated one inverted list at a time, and a pair is pruned as soon as
the suffix norms rule out the target range. Suffixes are scored only for the remaining candidates.

An anchor's threshold starts high, where pruning is most effective. It is lowered only for score
windows that still need results, until they have enough or their whole range has been searched.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.scratch import materialize, measured
from millrace.sizing import row_count, get_shuffle_partitions

# Each pass's threshold, as a fraction of the highest unsearched score. None searches the remainder.
_THRESHOLD_SHARES = (0.75, 0.25, None)
# Cumulative fraction of dimensions covered by the inverted lists. Pairs are pruned after each list.
_LIST_ENDS = (1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)
_PAIRS_AT_ONCE = 1 << 19
_WINDOW = ["anchor_id", "window_no"]
_HIT = [*_WINDOW, "filled", "id", "score"]


def top_k_in_score_ranges(
    windows: DataFrame, rows: DataFrame, count: int, same_label: bool, tile_side: int
) -> DataFrame:
    """Return each window's top ``count`` rows scoring in ``[low, high]``, excluding its anchor.

    ``windows`` has ``anchor_id``, ``window_no``, ``label``, ``vector``, ``low`` and ``high``, and
    ``rows`` has ``id``, ``label`` and ``vector``, all integer-valued. The two are joined on
    ``group``, and both must include its ``group_rows`` and ``group_anchors``. Returns the window
    key with each row's ``id``, ``score`` and 1-based ``rank``, with ties broken by the smaller id.
    """
    windows = measured(
        windows.filter("low <= high").withColumn("filled", F.lit(0).cast("long"))
    )
    rank_spec = Window.partitionBy(_WINDOW).orderBy(F.desc("score"), "id")
    results = []
    for ratio in _THRESHOLD_SHARES:
        cutoff = (
            F.col("low")
            if ratio is None
            else F.least("high", F.floor(F.col("high") * ratio))
        )
        queries = windows.withColumn("threshold", F.greatest("low", cutoff))
        hits = materialize(
            _join_in_tiles(
                queries, row_count(windows), rows, count, same_label, tile_side
            )
            .withColumn("place", F.row_number().over(rank_spec))
            .withColumn("rank", (F.col("filled") + F.col("place")).cast("int"))
            .filter((F.col("place") <= count) & (F.col("rank") <= count))
            .select(*_WINDOW, "id", "score", "rank")
        )
        results.append(hits)
        if ratio is None:
            break
        max_ranks = hits.groupBy(_WINDOW).agg(F.max("rank").alias("reached"))
        windows = measured(
            queries.filter("threshold > low")
            .join(max_ranks, _WINDOW, "left")
            .withColumn("filled", F.coalesce("reached", "filled"))
            .withColumn("high", F.col("threshold") - 1)
            .filter(F.col("filled") < count)
            .select(windows.columns)
        )
        if not row_count(windows):
            break
    return reduce(DataFrame.union, results)


class PrefixIndex:
    """An inverted index of vector prefixes, with one list per range of dimensions.

    ``min_norm`` is the lowest ratio of threshold to anchor norm that will be queried.
    """

    def __init__(self, vectors: np.ndarray, min_norm: float):
        order = np.argsort(-np.square(vectors, dtype=float).sum(axis=0), kind="stable")
        boundaries = np.unique(
            np.ceil(np.array([0, *_LIST_ENDS]) * len(order)).astype(int)
        )
        self._ranges = [order[start:stop] for start, stop in pairwise(boundaries)]
        self._vectors = vectors
        self._rest = self._remaining_norms(vectors)
        self.is_omitted = self._rest[:, :-1] < min_norm
        self._lists = []
        for range_idx, dimensions in enumerate(self._ranges):
            subvectors = vectors[:, dimensions]
            indexed_rows = np.flatnonzero(
                subvectors.any(axis=1) & ~self.is_omitted[:, range_idx]
            )
            self._lists.append((indexed_rows, subvectors[indexed_rows]))

    def search(
        self,
        anchors: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        pair_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, anchor index and exact score of unpruned pairs in ``pair_mask``."""
        suffix_norms = self._remaining_norms(anchors)
        tolerance = 1e-9 * suffix_norms[:, 0] * self._rest[:, 0].max()
        midpoint = low / 2 + high / 2
        radius = high / 2 - low / 2 + tolerance
        is_candidate = pair_mask & (
            np.outer(self._rest[:, 0], suffix_norms[:, 0]) + tolerance >= low
        )
        partial_scores = np.zeros(is_candidate.shape, anchors.dtype)
        for range_idx, (indexed_rows, values) in enumerate(self._lists):
            is_active = is_candidate[indexed_rows].any(axis=1)
            rows = indexed_rows[is_active]
            scores = (
                partial_scores[rows]
                + values[is_active] @ anchors[:, self._ranges[range_idx]].T
            )
            suffix_bound = np.outer(
                self._rest[rows, range_idx + 1], suffix_norms[:, range_idx + 1]
            )
            partial_scores[rows] = scores
            is_candidate[rows] &= np.abs(scores - midpoint) <= suffix_bound + radius

        row_idx, anchor_idx = np.nonzero(is_candidate)
        scores = partial_scores[row_idx, anchor_idx]
        for range_idx, dimensions in enumerate(self._ranges):
            pending = np.flatnonzero(self.is_omitted[row_idx, range_idx])
            for dim in dimensions if len(pending) else ():
                scores[pending] += (
                    self._vectors[row_idx[pending], dim]
                    * anchors[anchor_idx[pending], dim]
                )
        return row_idx, anchor_idx, scores.astype(np.int64)

    def _remaining_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's suffix norm at the start of every range, plus a trailing zero."""
        squares = [
            np.square(vectors[:, dims], dtype=float).sum(axis=1)
            for dims in self._ranges
        ]
        reversed_squares = np.column_stack([np.zeros(len(vectors)), *reversed(squares)])
        return np.sqrt(np.cumsum(reversed_squares, axis=1)[:, ::-1])


def _join_in_tiles(
    windows: DataFrame,
    n_windows: int,
    rows: DataFrame,
    count: int,
    same_label: bool,
    side: int,
) -> DataFrame:
    n_blocks = {
        "down": F.ceil(F.least("group_anchors", F.lit(n_windows)) / side),
        "across": F.ceil(F.col("group_rows") / side),
    }
    tile_key = ["group", *n_blocks]

    def group_by_tile(
        df: DataFrame, id_col: str, hash_axis: str, replica_axis: str, *columns: str
    ):
        return (
            df.filter(n_blocks[replica_axis] > 0)
            .withColumn(hash_axis, F.pmod(F.xxhash64(id_col), n_blocks[hash_axis]))
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), n_blocks[replica_axis] - 1)),
            )
            .select(*tile_key, id_col, "label", "vector", *columns)
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_key)
            .groupBy(tile_key)
        )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        hits = (
            _search_tile(queries, candidates, count, same_label)
            if queries and candidates
            else []
        )
        return pa.table(
            list(np.vstack([np.zeros((0, len(_HIT)), np.int64), *hits]).T), _HIT
        )

    query_cols = "window_no", "filled", "threshold", "high"
    queries = group_by_tile(windows, "anchor_id", "down", "across", *query_cols)
    cogrouped = queries.cogroup(group_by_tile(rows, "id", "across", "down"))
    return cogrouped.applyInArrow(search, ", ".join(f"{name} long" for name in _HIT))


def _search_tile(windows: pa.Table, rows: pa.Table, count: int, same_label: bool):
    """Yield matrices of hits. An anchor is scored once for all of its windows."""
    windows = windows.sort_by("anchor_id")
    anchor_ids, window_nos, n_filled, low, high = (
        windows[name].to_numpy() for name in (*_WINDOW, "filled", "threshold", "high")
    )
    _, first_idx, window_to_anchor = np.unique(
        anchor_ids, return_index=True, return_inverse=True
    )
    anchors, vectors = _to_padded_matrices(
        windows["vector"].take(first_idx), rows["vector"]
    )
    min_scores = np.minimum.reduceat(low, first_idx)
    max_scores = np.maximum.reduceat(high, first_idx)
    norms = np.maximum(np.linalg.norm(anchors, axis=1), 1)
    index = PrefixIndex(vectors, (min_scores / norms).min())

    ids = rows["id"].to_numpy()
    labels = pa.chunked_array(
        rows["label"].chunks + windows["label"].chunks
    ).combine_chunks()
    row_labels, window_labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(ids)]
    )
    batch_size = max(1, _PAIRS_AT_ONCE // len(ids))
    for start in range(0, len(first_idx), batch_size):
        batch = slice(start, start + batch_size)
        pair_mask = (
            row_labels[:, None] == window_labels[first_idx[batch]]
        ) == same_label
        pair_mask &= ids[:, None] != anchor_ids[first_idx[batch]]
        row_idx, anchor_idx, scores = index.search(
            anchors[batch], min_scores[batch], max_scores[batch], pair_mask
        )
        order = np.lexsort((ids[row_idx], -scores, anchor_idx))
        row_idx, scores = row_idx[order], scores[order]
        offsets = arrays.lengths_to_offsets(
            np.bincount(anchor_idx, minlength=batch_size)
        )

        batch_windows = np.flatnonzero(
            window_to_anchor // batch_size == start // batch_size
        )
        hit_starts = []
        hit_counts = []
        for i in batch_windows:
            begin, end = offsets[window_to_anchor[i] - start :][:2]
            left, right = np.searchsorted(-scores[begin:end], [-high[i], 1 - low[i]])
            hit_starts.append(begin + left)
            hit_counts.append(min(right - left, count - n_filled[i]))
        win_idx = np.repeat(batch_windows, hit_counts)
        hit_idx = arrays.ranges(np.array(hit_starts), np.array(hit_counts))
        yield np.column_stack(
            [
                anchor_ids[win_idx],
                window_nos[win_idx],
                n_filled[win_idx],
                ids[row_idx[hit_idx]],
                scores[hit_idx],
            ]
        )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad vectors to a common width, using floats if their inner products stay exact."""
    ragged = [arrays.flat_values(column) for column in columns]
    width = max(np.diff(offsets).max() for _, offsets in ragged)
    matrices = []
    for values, offsets in ragged:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        matrices.append(matrix)
    score_bound = np.prod([np.linalg.norm(matrix, axis=1).max() for matrix in matrices])
    return (
        [matrix.astype(float) for matrix in matrices]
        if score_bound < 2.0**52
        else matrices
    )
