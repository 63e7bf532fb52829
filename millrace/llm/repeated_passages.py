"""Passage-level deduplication: remove long passages that also occur in an earlier document.

``recompression`` assigns each sliding window of words an anchor, a high-level symbol that depends
only on the window's content. Consecutive windows with the same anchor form a run, and runs are
shuffled instead of every window:

1. If an anchor occurs in only one document, all of its windows are pruned.
2. If a run occurs verbatim in an earlier document, the whole run is a duplicate.
3. If an anchor occurs in different contexts, as at the boundaries of a repeated passage, the first
   occurrence of each variant is compared window by window.

There is no pairwise comparison: each occurrence is checked against the minimum id for its content,
computed by aggregation. Word sequences are treated as equal if their anchors and 64-bit
fingerprints match.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.recompression import window_anchors
from millrace.operators.skew import with_aggregates
from millrace.scratch import materialize, measured, short_lived_results
from millrace.sizing import hint_hash_join

WINDOW_WORDS = 50

# Ids may not be unique, so documents are keyed by sort position and text hash.
_DOCUMENT = ["place", "text_hash"]
_CONTENT = ["anchor", "fingerprint"]
_LAST_PLACE = (1 << 63) - 1
_RANGES = (
    "anchor array<long>, fingerprint array<long>, start array<int>, stop array<int>"
)


def with_repeats_removed(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every span of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. All windows are evaluated against the
    original input. Adds ``n_words``, ``n_removed``, ``removed`` (zero-based ``(start, stop)`` word
    spans) and ``kept_text`` (the remaining text, with its whitespace preserved). Existing columns
    with these names are replaced, and all others pass through.

    Text that is null, empty or shorter than a window is unchanged, and long text is never
    truncated. Repeats within a single document are kept. Rows with the same id are not deduplicated
    against each other, and duplicate rows get the same result. Null ids sort last. Empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_PLACE)).alias(
        "place"
    )
    rows = documents.select(
        sort_key,
        F.xxhash64("text").alias("text_hash"),
        "text",
        F.struct("*").alias("row"),
    )
    with short_lived_results() as keep:
        spans = keep(
            _collect_per_document(
                _find_repeated_spans(rows.drop("row"), window), "start", "stop"
            )
        )
    schema = "n_words long, n_removed long, start array<long>, stop array<long>, cut_text string"
    with_spans = rows.join(hint_hash_join(spans), _DOCUMENT, "left")
    new_cols = {
        "n_words": F.col("n_words"),
        "n_removed": F.col("n_removed"),
        "removed": F.arrays_zip("start", "stop"),
        "kept_text": F.coalesce("cut_text", "text"),
    }
    row = F.col("row")
    for name, value in new_cols.items():
        row = row.withField(name, value)
    deduplicated = arrays.with_text_columns(
        with_spans, _remove_ranges, schema, "start", "stop"
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping word ranges that together cover all repeated windows."""
    with short_lived_results() as keep:
        runs = with_aggregates(
            materialize(
                _extract_ranges(texts, lambda batch: _find_anchor_runs(batch, window))
            ),
            ["anchor"],
            earliest=F.min("place"),
            latest=F.max("place"),
            least=F.min("fingerprint"),
            greatest=F.max("fingerprint"),
        )
        candidate_runs = runs.filter("earliest < latest").selectExpr(
            *_DOCUMENT, *_CONTENT, "start", "stop", "least < greatest AS varies"
        )
        flagged_runs = keep(_with_is_repeat(materialize(candidate_runs)))

    unresolved_runs = flagged_runs.filter(F.col("varies") & ~F.col("is_repeat"))
    unresolved_by_doc = measured(
        _collect_per_document(unresolved_runs, "anchor", "start", "stop")
    )
    windows = _extract_ranges(
        texts.join(hint_hash_join(unresolved_by_doc), _DOCUMENT),
        lambda *batch: _expand_runs_to_windows(*batch, window),
        *unresolved_by_doc.columns[len(_DOCUMENT) :],
    )
    # Windows starting in the same window-sized bucket overlap, so merge them into one range.
    repeated = (
        _with_is_repeat(materialize(windows))
        .filter("is_repeat")
        .groupBy(*_DOCUMENT, F.expr(f"start div {window:d}"))
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    span_cols = [*_DOCUMENT, "start", "stop"]
    return (
        flagged_runs.filter("is_repeat")
        .select(span_cols)
        .union(repeated.select(span_cols))
    )


def _with_is_repeat(ranges: DataFrame) -> DataFrame:
    with_earliest = with_aggregates(ranges, _CONTENT, earliest=F.min("place"))
    is_repeat = F.col("earliest") < F.col("place")
    return with_earliest.withColumn("is_repeat", is_repeat).drop(
        "earliest", "fingerprint"
    )


def _collect_per_document(ranges: DataFrame, *columns: str) -> DataFrame:
    """Collect the columns into per-document arrays, bounded in size by the word count."""
    collected = ranges.groupBy(_DOCUMENT).agg(
        F.collect_set(F.struct(*columns)).alias("ranges")
    )
    return collected.select(*_DOCUMENT, *(f"ranges.{name}" for name in columns))


def _extract_ranges(
    texts: DataFrame, extract_fn: Callable[..., dict], *extra_cols: str
) -> DataFrame:
    extracted = arrays.with_text_columns(texts, extract_fn, _RANGES, *extra_cols)
    return extracted.select(
        *_DOCUMENT, F.inline(F.arrays_zip(*_CONTENT, "start", "stop"))
    )


def _find_anchor_runs(texts: pa.Array, window: int) -> dict:
    """Find runs of consecutive windows that share an anchor.

    The texts are concatenated for parsing, which does not affect the anchors.
    """
    words = arrays.split_words(texts)
    hashes = words.hashes()
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    starts = arrays.ranges(words.offsets[:-1], counts)
    anchors = window_anchors(hashes, window)[starts].view(np.int64)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[arrays.lengths_to_offsets(counts)] = True
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    offsets = np.searchsorted(boundaries, arrays.lengths_to_offsets(counts))
    spans = starts[first], starts[last] + window
    return _build_range_columns(anchors[first], *spans, offsets, hashes, words.offsets)


def _expand_runs_to_windows(
    texts: pa.Array, anchors: pa.Array, starts: pa.Array, stops: pa.Array, window: int
) -> dict:
    """Expand each anchor run into its individual windows."""
    words = arrays.split_words(texts)
    run_start, run_stop, offsets = _to_batch_ranges(starts, stops, words.offsets)
    counts = run_stop - window - run_start + 1
    anchor = np.repeat(arrays.flat_values(anchors)[0], counts)
    start = arrays.ranges(run_start, counts)
    offsets = arrays.lengths_to_offsets(counts)[offsets]
    return _build_range_columns(
        anchor, start, start + window, offsets, words.hashes(), words.offsets
    )


def _to_batch_ranges(
    starts: pa.Array, stops: pa.Array, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert text-relative word ranges to batch-relative starts, stops and per-text offsets."""
    (start, offsets), (stop, _) = arrays.flat_values(starts), arrays.flat_values(stops)
    text_starts = word_offsets[arrays.offsets_to_segment_ids(offsets)]
    return start + text_starts, stop + text_starts, offsets


def _build_range_columns(
    anchors: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    offsets: np.ndarray,
    word_hashes: np.ndarray,
    word_offsets: np.ndarray,
) -> dict:
    data = word_hashes.tobytes()
    size = word_hashes.itemsize
    contents = map(
        data.__getitem__, map(slice, (starts * size).tolist(), (stops * size).tolist())
    )
    fingerprints = np.fromiter(
        map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(starts)
    )
    text_starts = word_offsets[arrays.offsets_to_segment_ids(offsets)]
    return {
        "anchor": arrays.as_lists(anchors, offsets),
        "fingerprint": arrays.as_lists(fingerprints.view(np.int64), offsets),
        "start": arrays.as_lists(starts - text_starts, offsets),
        "stop": arrays.as_lists(stops - text_starts, offsets),
    }


def _remove_ranges(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> dict:
    """Merge each text's ranges, then remove the words they cover and the trailing whitespace."""
    data, byte_offsets = arrays.flat_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_space = np.append(True, is_space)
    follows_space[byte_offsets] = True
    word_starts = np.flatnonzero(follows_space[:-1] & ~is_space)
    word_offsets = np.searchsorted(word_starts, byte_offsets)

    start, stop, offsets = _merge_ranges(*_to_batch_ranges(starts, stops, word_offsets))
    text_idx = arrays.offsets_to_segment_ids(offsets)
    byte_start = word_starts[start]
    byte_stop = np.minimum(
        np.append(word_starts, len(data))[stop], byte_offsets[text_idx + 1]
    )
    lengths = np.diff(
        np.column_stack([byte_start, byte_stop]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    cumulative_removed = arrays.lengths_to_offsets(byte_stop - byte_start)[offsets]
    kept_texts = arrays.as_binaries(kept_bytes, byte_offsets - cumulative_removed)
    return {
        "n_words": np.diff(word_offsets),
        "n_removed": arrays.segment_sums(stop - start, offsets),
        "start": arrays.as_lists(start - word_offsets[text_idx], offsets),
        "stop": arrays.as_lists(stop - word_offsets[text_idx], offsets),
        "cut_text": pc.if_else(np.diff(offsets) > 0, kept_texts, None),
    }


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each text."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        starts[boundaries[:-1]],
        stops[boundaries[1:] - 1],
        np.searchsorted(boundaries, offsets),
    )
