"""Shared training utilities for small models: bounded sampling and an optimizer."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions.values import constant, hashed_fraction
from millrace.operators.skew import lookup_join
from millrace.scratch import materialize, measured, short_lived_results

# Texts larger than this fraction of the byte budget are considered only after shorter ones.
_LONG_SHARE = 1 / 64


class SampleLimits(NamedTuple):
    """Maximum row count and total text size, in bytes, of a training sample."""

    rows: int = 3000
    text_bytes: int = 8 << 20


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    balanced: bool = False,
) -> pa.Table:
    """Sample full texts from ``documents`` with their ``label`` from ``labels (doc_id, label)``.

    Sampling uses a hash of the id, so it is deterministic. Duplicates are removed, and rows with a
    missing id, text or label are skipped. A ``balanced`` sample takes roughly the same number of
    rows per label, or all rows of a rare label.

    Labels are then interleaved in proportion to their row counts to fill the byte budget. A text
    that exceeds the remaining budget is skipped and the next is tried. Very long texts come last so
    they can't displace shorter ones. Empty input returns an empty sample.
    """
    labels = labels.select("doc_id", "label").dropna()
    with short_lived_results():
        if balanced:
            with_counts = lookup_join(
                labels, measured(labels.groupBy("label").count()), ["label"]
            )
        else:
            with_counts = labels.withColumn("count", F.lit(labels.count()))
        # Prefilter on each row's expected rank within its stratum to keep the sort input small.
        expected_rank = hashed_fraction("doc_id") * F.col("count")
        sampled_labels = (
            with_counts.select("doc_id", "label", expected_rank.alias("draw"))
            .filter(F.col("draw") <= 2 * limits.rows)
            .orderBy("draw", "doc_id", "label")
            .limit(limits.rows)
        )
        texts = materialize(
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .filter(F.octet_length("text").between(1, limits.text_bytes))
            .groupBy(F.make_valid_utf8("text").alias("text"), "label")
            .agg(F.min("draw").alias("draw"))
            .withColumns(
                {"size": F.octet_length("text"), "key": F.xxhash64("text", "label")}
            )
        )
        candidates = (
            texts.drop("text").orderBy("draw", "key").limit(limits.rows).collect()
        )
        keys = constant(
            _select_keys_within_budget(candidates, limits.text_bytes), "array<bigint>"
        )
        sample = texts.filter(F.array_contains(keys, F.col("key"))).toArrow()
    return sample.sort_by([("draw", "ascending"), ("key", "ascending")]).select(
        ["text", "label"]
    )


def _select_keys_within_budget(candidates: Sequence[Row], budget: int) -> list[int]:
    """Return the ``key`` of each row selected within the byte budget.

    Candidates must have a ``label`` and ``size`` and be in sampling order.
    """
    by_label = defaultdict(list)
    queue = []
    selected_keys = []
    for row in sorted(candidates, key=lambda row: row.size > budget * _LONG_SHARE):
        by_label[row.label].append(row)
    for rows in by_label.values():
        for rank, row in enumerate(rows):
            # A label with only long texts still gets one, provided it leaves room for other labels.
            max_fraction = (
                _LONG_SHARE if rank else max(_LONG_SHARE, 0.5 / len(by_label))
            )
            queue.append(
                (row.size > budget * max_fraction, rank / len(rows), row.key, row.size)
            )
    for _, _, key, size in sorted(queue):
        if size <= budget:
            selected_keys.append(key)
            budget -= size
    return selected_keys


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            param -= rate * first_moment / (1 - 0.9**self._steps) / denominator


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
