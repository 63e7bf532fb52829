"""Topic modeling for publications using latent Dirichlet allocation (Blei et al., 2003).

Feature hashing keeps the model size fixed without truncating the vocabulary. The model is fitted
with full-batch variational EM: on each pass, tasks compute expected counts for their partitions,
and Spark sums them by bucket.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import terms
from millrace.operators.citations.records import abstract, get_latest_records, title
from millrace.scratch import materialize
from millrace.sizing import broadcast_if_small, ensure_parallelism
from millrace.sources.tables import write_and_read_back

TOP_WORD_COUNT = 10

_INFERENCE_STEPS = 8
_INFERENCE_BATCH_SIZE = 256

# Pickle the inference code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tokenize_publications(records: DataFrame) -> DataFrame:
    """Tokenize each publication's title and abstract into lowercase ``terms``."""
    text = F.concat_ws(" ", title(), abstract()).alias("text")
    return get_latest_records(records, text).select(
        "pmid", terms("text").alias("terms")
    )


def discover_topics(
    publications: DataFrame,
    topic_count: int = 8,
    passes: int = 12,
    bucket_count: int = 1 << 16,
    max_publication_share: float | None = None,
    model_folder: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Fit an LDA model and return ``share`` and ``leading_words`` per publication and topic.

    A publication's topic shares sum to 1, and are uniform if it has no terms. ``leading_words``
    holds the topic's most distinctive terms. If ``max_publication_share`` is set, terms that occur
    in a larger fraction of publications are dropped. If ``model_folder`` is set, the per-topic
    ``counts`` for each ``bucket`` are written there.
    """
    publications = materialize(publications)
    if max_publication_share is not None:
        publications = _drop_common_terms(publications, max_publication_share)
    hashes = F.transform(
        "terms", lambda term: F.pmod(F.hash(term), F.lit(bucket_count))
    )
    hashed = materialize(
        ensure_parallelism(publications).select(
            "pmid", F.sort_array(hashes).alias("buckets")
        )
    )

    counts = np.random.default_rng(seed).gamma(10.0, 0.1, (bucket_count, topic_count))
    for _ in range(passes):
        counts = _compute_expected_counts(hashed, _compute_word_weights(counts))
    nonzero_buckets = np.flatnonzero(counts.any(axis=1))
    table = pa.table(
        {"bucket": nonzero_buckets, "counts": _to_list_array(counts[nonzero_buckets])}
    )
    model = publications.sparkSession.createDataFrame(table)
    model = (
        write_and_read_back(model, model_folder) if model_folder else materialize(model)
    )

    top_words = _get_top_words(publications, model, counts)
    return (
        _infer_topic_distributions(hashed, _compute_word_weights(counts))
        .select("pmid", F.posexplode("mix").alias("topic_no", "share"))
        .withColumn("leading_words", F.lit(top_words)[F.col("topic_no")])
    )


def _drop_common_terms(publications: DataFrame, max_share: float) -> DataFrame:
    """Drop terms that occur in more than ``max_share`` of the publications.

    The list collected to the driver is bounded by the mean publication length / ``max_share``.
    """
    grouped_terms = publications.select(
        F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    common_terms = grouped_terms.count().filter(
        F.col("count") > max_share * publications.count()
    )
    stop_words = [row.term for row in common_terms.collect()]
    return publications.withColumn(
        "terms", F.filter("terms", lambda term: ~term.isin(stop_words))
    )


def _compute_expected_counts(hashed: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Run one E-step and return the expected count for each bucket and topic."""
    topic_columns = [f"theme_{topic_no}" for topic_no in range(len(weights))]

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(weights.shape)
        for _, _, buckets, expected_counts in _infer_batches(batches, weights):
            for topic_totals, topic_counts in zip(partial_counts, expected_counts):
                np.add.at(topic_totals, buckets, topic_counts.astype(float))
        nonzero_buckets = np.flatnonzero(partial_counts.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *partial_counts[:, nonzero_buckets]],
            ["bucket", *topic_columns],
        )

    schema = ", ".join(["bucket long", *(f"{name} double" for name in topic_columns)])
    totals = (
        hashed.mapInArrow(compute_partition_counts, schema)
        .groupBy("bucket")
        .sum(*topic_columns)
        .toArrow()
    )
    counts = np.zeros(weights.T.shape)
    counts[totals["bucket"].to_numpy()] = np.column_stack(totals.columns[1:])
    return counts


def _infer_topic_distributions(hashed: DataFrame, weights: np.ndarray) -> DataFrame:
    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, gamma, _, _ in _infer_batches(batches, weights):
            distributions = gamma.T / gamma.sum(axis=0, dtype=float)[:, None]
            yield pa.record_batch([ids, _to_list_array(distributions)], ["pmid", "mix"])

    return hashed.mapInArrow(infer_partition, "pmid string, mix array<double>")


def _infer_batches(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[tuple]:
    """Run variational inference on chunks of publications.

    Yield each chunk's IDs, ``gamma[topic]`` (unnormalized topic weights per publication), buckets
    and ``expected_counts[topic]``.
    """
    for batch in batches:
        for start in range(0, len(batch), _INFERENCE_BATCH_SIZE):
            chunk = batch.slice(start, _INFERENCE_BATCH_SIZE)
            buckets = chunk["buckets"]
            bucket_count = weights.shape[1]
            flat_indices = (
                buckets.value_parent_indices().to_numpy() * bucket_count
                + buckets.flatten().to_numpy()
            )
            flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
            nonempty_docs, starts, lengths = np.unique(
                flat_indices // bucket_count, True, return_counts=True
            )
            term_weights = weights.take(flat_indices % bucket_count, axis=1)
            term_counts = term_counts.astype(np.float32)
            gamma = np.ones((len(weights), len(chunk)), np.float32)
            for _ in range(_INFERENCE_STEPS):
                expected_counts = (
                    np.repeat(_exp_digamma(gamma[:, nonempty_docs]), lengths, axis=1)
                    * term_weights
                )
                expected_counts *= term_counts / expected_counts.sum(axis=0)
                gamma[:, nonempty_docs] = 1 / len(weights) + np.add.reduceat(
                    expected_counts, starts, axis=1
                )
            yield chunk["pmid"], gamma, flat_indices % bucket_count, expected_counts


def _compute_word_weights(counts: np.ndarray) -> np.ndarray:
    """Compute the geometric mean of each ``[topic, bucket]`` probability from expected counts."""
    smoothed = counts.T + 1 / counts.shape[1]
    totals = smoothed[:, counts.any(axis=1)].sum(axis=1, keepdims=True) + 1
    return np.ascontiguousarray(_exp_digamma(smoothed) / totals + 1e-20, np.float32)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` using two recurrence steps and an asymptotic series."""
    return (x + 1.5 + 1 / (24 * (x + 1.5))) * np.exp(-1 / x - 1 / (x + 1))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _get_top_words(
    publications: DataFrame, model: DataFrame, counts: np.ndarray
) -> list[str]:
    """Return the terms that contribute most to each topic's KL divergence from the corpus."""
    topic_marginal = F.lit(((counts.sum(axis=0) + 1) / (counts.sum() + 1)).tolist())[
        F.col("topic_no")
    ]
    total = F.aggregate("counts", F.lit(0.0), lambda acc, count: acc + count)
    topic_share = F.col("of_theme") / F.col("total")
    weight = F.col("count") * topic_share * F.log(topic_share / topic_marginal)
    rank_window = Window.partitionBy("topic_no").orderBy(F.desc("weight"), "term")
    top_words = (
        publications.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .withColumn("bucket", F.pmod(F.hash("term"), F.lit(len(counts))))
        .join(broadcast_if_small(model.withColumn("total", total)), "bucket")
        .select("*", F.posexplode("counts").alias("topic_no", "of_theme"))
        .select("topic_no", "term", weight.alias("weight"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_WORD_COUNT)
        .orderBy("place")
        .collect()
    )
    topics = range(counts.shape[1])
    return [
        " ".join(row.term for row in top_words if row.topic_no == topic)
        for topic in topics
    ]
