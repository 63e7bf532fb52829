"""Quality filtering with a conditional random field that labels lines as content or boilerplate.

The model is a linear-chain CRF (Lafferty, McCallum and Pereira, 2001) over line shape features, so
ambiguous lines tend to take their neighbours' label. A document is kept if enough of its characters
are in content lines, and it is neither too short nor too repetitive.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.arrays import (
    TokenizedTexts,
    to_numpy_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from millrace.llm.training import Adam, SampleLimits, labelled_sample

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SENTENCE_END = r"[\pL\pN\pM][.?!。？！।][\"')”»]?$"
_FEATURE_COUNT = 12
_RUN_LINES = 4
_CHAIN_LINES = 32
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_share double, boilerplate_lines array<int>"
)


class LineModel(NamedTuple):
    """CRF feature ``weights`` for the content label, and ``transitions[from, to]``; 1 is content."""

    weights: np.ndarray
    transitions: np.ndarray


class LineFeatures(NamedTuple):
    """Counts and features for the non-blank lines in a batch, with ``offsets`` per text."""

    offsets: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def train_line_model(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> LineModel:
    """Train the CRF on a bounded sample of the documents in ``labels (doc_id, quality)``.

    A line is labelled as content if its document has quality 1 and it doesn't duplicate an earlier
    line. If there are no such lines, returns an untrained model that labels everything as content.
    """
    binary_labels = labels.select("doc_id", (F.col("quality") == 1).alias("label"))
    sample = labelled_sample(documents, binary_labels, limits)
    texts = sample["text"].combine_chunks()
    is_positive = sample["label"].to_numpy()
    if not is_positive.any():
        return _create_untrained_model()
    features, is_content = [], []
    for start, stop in arrays.slice_bounds(texts):
        lines = extract_line_features(texts[start:stop])
        features.append(lines.features)
        is_content.append(
            is_positive[start + offsets_to_segment_ids(lines.offsets)]
            & ~lines.counts["n_dup_lines"]
        )
    return fit_crf(np.concatenate(features), np.concatenate(is_content))


def with_line_quality(
    documents: DataFrame,
    model: LineModel,
    min_content_share: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Compute quality metrics and filter flags over each row's full ``text``, without a shuffle.

    Adds these columns, replacing any of the same name:

    * ``n_words``, ``word_chars`` and ``n_symbols``;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by 8-grams that occur more than once in the text;
    * ``boilerplate_lines``: zero-based line numbers;
    * ``content_share``: the fraction of word characters in content lines;
    * ``base_failed``: the text has too few words, or too many repeated ones;
    * ``kept``: the text passes the base checks and has enough content.

    Null or empty text gets zero counts and a zero share, and fails. Duplicate rows get identical
    results. Ties between labellings go to content. Empty input produces an empty DataFrame.
    """
    with_metrics = arrays.with_text_columns(
        documents, lambda texts: _compute_quality_metrics(texts, model), _SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    should_keep = ~base_failed & (F.col("content_share") >= min_content_share)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": should_keep})


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute counts and CRF features for every line that contains a word."""
    lines = pc.split_pattern(texts, "\n")
    words = arrays.split_words(lines.flatten())
    line_offsets = lines.offsets.to_numpy()
    has_words = np.diff(words.offsets) > 0
    text_ids = offsets_to_segment_ids(line_offsets)[has_words]
    n_words = np.diff(words.offsets)[has_words]
    word_offsets = lengths_to_offsets(n_words)

    def sum_per_line(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values[words.codes], word_offsets)

    word_bytes, byte_offsets = arrays.flat_bytes(words.vocabulary)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_repeated = _in_repeated_window(
        words._replace(offsets=words.offsets[line_offsets])
    )
    counts = {
        "n_words": n_words,
        "word_chars": sum_per_line(word_lengths),
        "n_symbols": sum_per_line(segment_sums(_IS_SYMBOL[word_bytes], byte_offsets)),
        "n_dup_lines": _is_duplicate_line(lines.flatten().filter(has_words), text_ids),
        "n_repeat_words": segment_sums(is_repeated, word_offsets),
    }

    repeats_previous_word = np.diff(words.codes, prepend=-1) == 0
    repeats_previous_word[word_offsets[:-1]] = False
    first_words = words.vocabulary.take(words.codes[word_offsets[:-1]])
    last_words = words.vocabulary.take(words.codes[word_offsets[1:] - 1])
    features = [
        np.ones(len(n_words)),
        np.log(np.minimum(n_words, 200)) / 4,
        np.log(np.minimum(counts["word_chars"] / n_words, 20)) / 2,
        np.minimum(counts["n_symbols"] / n_words, 1),
        sum_per_line(~to_numpy_mask(pc.match_substring_regex(words.vocabulary, r"\pL")))
        / n_words,
        sum_per_line(
            to_numpy_mask(pc.utf8_is_upper(words.vocabulary)) & (word_lengths > 2)
        )
        / n_words,
        sum_per_line(word_lengths <= 3) / n_words,
        segment_sums(repeats_previous_word, word_offsets) / n_words,
        counts["n_repeat_words"] / n_words,
        counts["n_dup_lines"],
        to_numpy_mask(pc.utf8_is_lower(pc.utf8_slice_codeunits(first_words, 0, 1))),
        to_numpy_mask(pc.match_substring_regex(last_words, _SENTENCE_END)),
    ]
    line_numbers = np.flatnonzero(has_words) - line_offsets[text_ids]
    return LineFeatures(
        lengths_to_offsets(has_words)[line_offsets],
        line_numbers,
        counts,
        np.column_stack(features),
    )


def fit_crf(
    features: np.ndarray,
    is_content: np.ndarray,
    steps: int = 120,
    l2_penalty: float = 1e-5,
) -> LineModel:
    """Fit the CRF by maximizing the conditional likelihood of the labelled lines.

    Short runs of lines are shuffled into chains of equal length. This places content next to
    boilerplate, so the model doesn't learn that a whole document has a single label.
    """
    model = _create_untrained_model()
    if not len(features):
        return model
    num_chains = -(-len(features) // _CHAIN_LINES)
    runs = np.resize(np.arange(len(features)), num_chains * _CHAIN_LINES).reshape(
        -1, _RUN_LINES
    )
    indices = (
        np.random.default_rng(0).permutation(runs).reshape(num_chains, _CHAIN_LINES).T
    )
    features = features[indices]
    labels = is_content[indices].astype(int)
    observed_counts = np.bincount(
        (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
    ).reshape(2, 2)
    optimizer = Adam(model)
    for _ in range(steps):
        content_probs, expected_counts = chain_marginals(
            features @ model.weights, model.transitions
        )
        gradients = (
            np.tensordot(content_probs - labels, features),
            expected_counts - observed_counts,
        )
        optimizer.step(
            [
                grad / labels.size + l2_penalty * param
                for grad, param in zip(gradients, model)
            ],
            rate=0.3,
        )
    return model


def chain_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over ``scores[line, chain]``.

    Returns each line's probability of being content, and the expected count of each transition.
    """
    transition_potentials = np.exp(transitions)
    emissions = np.stack([np.ones_like(scores), np.exp(scores)], axis=-1)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scales = np.empty((*scores.shape, 1))
    for line in range(len(scores)):
        if line:
            forward[line] *= forward[line - 1] @ transition_potentials
        scales[line] = forward[line].sum(axis=-1, keepdims=True)
        forward[line] /= scales[line]
    emissions /= scales
    for line in reversed(range(len(scores) - 1)):
        backward[line] = (
            emissions[line + 1] * backward[line + 1]
        ) @ transition_potentials.T
    weighted_backward = (emissions * backward)[1:].reshape(-1, 2)
    return (forward * backward)[..., 1], transition_potentials * (
        forward[:-1].reshape(-1, 2).T @ weighted_backward
    )


def viterbi(scores: list[float], transitions: np.ndarray) -> list[bool]:
    """Decode the most likely label sequence for one chain; True means content.

    With two labels it is enough to track the score margin between the best path ending in content
    and the best path ending in boilerplate.
    """
    (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
        transitions.tolist()
    )
    margins = scores[:1]
    for score in scores[1:]:
        margins.append(
            score
            + max(to_content, margins[-1] + stay_content)
            - max(stay_boilerplate, margins[-1] + to_boilerplate)
        )
    labels, threshold = [], 0.0
    for margin in reversed(margins):
        labels.append(margin >= threshold)
        threshold = (
            to_content - stay_content
            if labels[-1]
            else stay_boilerplate - to_boilerplate
        )
    return labels[::-1]


def _create_untrained_model() -> LineModel:
    return LineModel(np.zeros(_FEATURE_COUNT), np.zeros((2, 2)))


def _compute_quality_metrics(texts: pa.Array, model: LineModel) -> dict:
    lines = extract_line_features(texts)
    scores = (lines.features @ model.weights).tolist()
    is_content = np.zeros(len(scores), bool)
    for start, stop in pairwise(lines.offsets):
        is_content[start:stop] = viterbi(scores[start:stop], model.transitions)
    totals = {
        name: segment_sums(values, lines.offsets)
        for name, values in lines.counts.items()
    }
    content_chars = segment_sums(lines.counts["word_chars"] * is_content, lines.offsets)
    return totals | {
        "content_share": content_chars / np.maximum(totals["word_chars"], 1),
        "boilerplate_lines": pa.LargeListArray.from_arrays(
            lengths_to_offsets(~is_content)[lines.offsets], lines.numbers[~is_content]
        ),
    }


def _is_duplicate_line(lines: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    keys = text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in their text."""
    window_counts = np.maximum(np.diff(words.offsets) - REPEAT_WINDOW + 1, 0)
    starts = arrays.ranges(words.offsets[:-1], window_counts)
    text_word_hashes = arrays.mix64(
        offsets_to_segment_ids(words.offsets) * len(words.vocabulary) + words.codes
    )
    hashes = arrays.window_hashes(text_word_hashes, REPEAT_WINDOW)[starts]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    starts = starts[to_numpy_mask(pc.is_in(hashes, pa.array(duplicate_hashes)))]
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + REPEAT_WINDOW] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0
