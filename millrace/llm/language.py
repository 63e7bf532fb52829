"""Language identification using averaged subword embeddings (Joulin et al., 2017).

Each word's byte n-grams are hashed into an embedding table. The mean embedding of the whole text is
fed to a linear softmax classifier. Temperature scaling, fitted on held-out passages, calibrates the
probabilities so that low-confidence predictions can be rejected.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.arrays import TokenizedTexts, lengths_to_offsets, ranges, segment_sums
from millrace.llm.training import SampleLimits, labelled_sample, softmax

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4)

_BUCKET_BITS = 18
_DIMENSIONS = 16
_BATCH_PASSAGES = 48
_MAX_PASSAGE_WORDS = 32
_CALIBRATION_PASSAGES = 2000
# Knuth's multiplier for hashing 32-bit values.
_MULTIPLIER = np.uint32(2654435761)


class LanguageModel(NamedTuple):
    """``embeddings`` by hash bucket, and a calibrated ``output`` layer with a column per language."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray


def train_language_model(
    documents: DataFrame,
    limits: SampleLimits = SampleLimits(rows=3000, text_bytes=4 << 20),
    steps_per_language: int = 100,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a bounded, class-balanced sample.

    Every fifth sampled document of each language is held out for probability calibration.
    """
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(documents, labels, limits, balanced=True)
    sample = sample.filter(_has_letter(sample["text"]))
    languages, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero so that unseen subwords do not bias the prediction.
    model = LanguageModel(
        languages.tolist(),
        np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        rng.normal(0, 0.5, (_DIMENSIONS, len(languages))).astype(np.float32),
    )
    if len(languages) < 2:
        return model

    words = _tokenize_lowercase(sample["text"].combine_chunks())
    holdout_idx = np.concatenate(
        [np.flatnonzero(targets == n)[4::5] for n in range(len(languages))]
    )
    train_idx = np.setdiff1d(np.arange(len(targets)), holdout_idx)
    for learning_rate in np.linspace(
        1, 0, steps_per_language * len(languages), endpoint=False
    ):
        batch_idx = rng.choice(train_idx, _BATCH_PASSAGES)
        _sgd_step(
            model,
            _sample_passages(words, batch_idx, rng),
            targets[batch_idx],
            float(learning_rate),
        )
    if not len(holdout_idx):
        return model
    batch_idx = rng.choice(holdout_idx, _CALIBRATION_PASSAGES)
    logits = (
        _mean_embeddings(_sample_passages(words, batch_idx, rng), model.embeddings.T)
        @ model.output
    )
    return model._replace(
        output=model.output / fit_temperature(logits, targets[batch_idx])
    )


def with_language(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """Predict the language of each row's full ``text``, without a shuffle.

    Adds or replaces ``lang_pred``, its calibrated probability ``score``, and ``accepted`` (whether
    the score reaches ``min_score``). Texts that are null or contain no letters are labelled ``und``
    with score 0 and rejected. Duplicate rows get identical results, and ties go to the language
    that sorts first. A model with no languages always predicts ``und`` and accepts any text that
    contains a letter. Empty input returns no rows.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    embeddings, output = model.embeddings, model.output
    if len(model.languages) < _DIMENSIONS:
        # Averaging commutes with the output layer, so project first to average fewer dimensions.
        embeddings, output = embeddings @ output, np.eye(len(model.languages))
    embedding_columns = np.ascontiguousarray(embeddings.T)

    def predict(texts: pa.Array) -> dict:
        has_letter = arrays.to_numpy_mask(_has_letter(texts))
        label_idx = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        accepted = has_letter
        if len(embedding_columns):
            probs = softmax(
                _mean_embeddings(_tokenize_lowercase(texts), embedding_columns) @ output
            )
            label_idx = np.where(has_letter, probs.argmax(axis=1), -1)
            score = np.where(has_letter, probs.max(axis=1), 0.0)
            accepted = has_letter & (score >= min_score)
        return {"lang_pred": labels[label_idx], "score": score, "accepted": accepted}

    schema = "lang_pred string, score double, accepted boolean"
    return arrays.with_text_columns(documents, predict, schema)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimizes negative log-likelihood (Guo et al., 2017)."""

    def loss(temperature: float) -> float:
        target_probs = softmax(logits / temperature)[np.arange(len(targets)), targets]
        return -np.log(target_probs + 1e-12).mean()

    return float(min(np.geomspace(0.25, 8, 41), key=loss))


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return arrays.split_words(pc.utf8_lower(texts))


def _hash_subwords(vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return hash buckets and per-word offsets for each n-gram size. Spaces mark word boundaries."""
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    data, offsets = arrays.flat_bytes(padded)
    subwords, ngrams = [], data.astype(np.uint32)
    for size in SUBWORD_BYTES:
        ngrams = ngrams[:-1] << 8 | data[size - 1 :]
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        buckets = ngrams[ranges(offsets[:-1], counts)] * _MULTIPLIER >> (
            32 - _BUCKET_BITS
        )
        subwords.append((buckets.astype(np.intp), lengths_to_offsets(counts)))
    return subwords


def _mean_embeddings(
    words: TokenizedTexts, embedding_columns: np.ndarray
) -> np.ndarray:
    """Return each text's mean subword embedding, computing each distinct word's sum only once."""
    subwords = _hash_subwords(words.vocabulary)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values.astype(float)[words.codes], words.offsets)

    counts = sum_per_text(sum(np.diff(offsets) for _, offsets in subwords))
    sums = [
        sum_per_text(
            sum(segment_sums(column[buckets], offsets) for buckets, offsets in subwords)
        )
        for column in embedding_columns
    ]
    return np.column_stack(sums) / np.maximum(counts, 1)[:, None]


def _sample_passages(
    words: TokenizedTexts, text_idx: np.ndarray, rng: np.random.Generator
) -> TokenizedTexts:
    """Sample a random span of words from each selected text. Short spans reduce overconfidence."""
    word_counts = np.diff(words.offsets)[text_idx]
    lengths = np.minimum(
        (_MAX_PASSAGE_WORDS ** rng.random(len(text_idx))).astype(int), word_counts
    )
    starts = words.offsets[text_idx] + rng.integers(0, word_counts - lengths + 1)
    codes = words.codes[ranges(starts, lengths)]
    return TokenizedTexts(
        np.arange(len(codes)), words.vocabulary.take(codes), lengths_to_offsets(lengths)
    )


def _sgd_step(
    model: LanguageModel,
    passages: TokenizedTexts,
    targets: np.ndarray,
    learning_rate: float,
) -> None:
    """Update the model in place with one SGD step on the cross-entropy of a batch of passages."""
    subwords = [
        (buckets, offsets[passages.offsets])
        for buckets, offsets in _hash_subwords(passages.vocabulary)
    ]
    counts = sum(np.diff(offsets) for _, offsets in subwords)[:, None].astype(
        np.float32
    )
    sums = sum(
        segment_sums(model.embeddings[buckets], offsets)
        for buckets, offsets in subwords
    )
    hidden = sums / counts
    logit_grads = softmax(hidden @ model.output)
    logit_grads[np.arange(len(targets)), targets] -= 1
    passage_updates = learning_rate * (logit_grads @ model.output.T) / counts
    model.output[:] -= learning_rate * hidden.T @ logit_grads
    for buckets, offsets in subwords:
        flat_idx = buckets[:, None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        subword_updates = np.repeat(passage_updates, np.diff(offsets), axis=0)
        np.subtract.at(
            model.embeddings.reshape(-1), flat_idx.ravel(), subword_updates.ravel()
        )
