"""Test hard negative mining against brute-force pairwise scoring. All vectors are synthetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, queries_sql, threshold_join
from millrace.llm.hard_negatives import MiningConfig, mine_hard_negatives
from millrace.llm.threshold_join import PrefixIndex
from tests.llm.corpus import query_corpus_rows
from tests.support import make_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_hard_negatives(
    rows: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    quantized = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    result = []
    for anchor_id, (anchor, anchor_label) in quantized.items():
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, (vector, label) in quantized.items()
            if vec_id != anchor_id and anchor_id % anchor_stride == 0
        )
        positives = [
            (vec_id, -score) for score, vec_id, is_positive in ranked if is_positive
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, is_positive in ranked if not is_positive
        ]
        for positive_id, positive_score in positives[: config.positives]:
            low, high = (
                config.least_share * positive_score,
                config.most_share * positive_score,
            )
            hard_negatives = [
                (vec_id, score) for vec_id, score in negatives if low <= score <= high
            ]
            for rank, (negative_id, score) in enumerate(
                hard_negatives[: config.negatives], start=1
            ):
                result.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(result)


def run_mining(
    spark, rows: list[tuple], anchor_stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    with_name_collisions = embeddings.withColumns(
        dict.fromkeys(["id", "row", "norm", "group"], F.lit("x"))
    )
    return collect_rows(
        mine_hard_negatives(
            with_name_collisions, F.col("vec_id") % anchor_stride == 0, config
        )
    )


def make_labelled_rows(vectors: np.ndarray, labels) -> list[tuple]:
    return list(zip(range(len(vectors)), vectors.tolist(), map(str, labels)))


@pytest.mark.usefixtures("as_if_large")
def test_many_tiles_with_label_skew_duplicate_vectors_and_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 20)) * rng.uniform(0.05, 1, (300, 1))
    vectors[::3] = vectors[0]
    vectors[1::4] *= rng.random((75, 20)) < 0.15
    rows = make_labelled_rows(
        vectors, np.where(rng.random(300) < 0.4, 0, rng.integers(1, 60, 300))
    )
    config = MiningConfig(tile_side=32)
    assert run_mining(spark, rows, 4, config) == brute_force_hard_negatives(
        rows, 4, config
    )


def test_handles_ties_non_positive_scores_and_mixed_dimensions(spark):
    rng = np.random.default_rng(1)
    rows = make_labelled_rows(
        rng.integers(-2, 3, (60, 3)) / 256, rng.integers(0, 14, 60)
    )
    rows += [
        (60, [], "0"),
        (61, [0.5], "1"),
        (62, [0.001] * 5000, "1"),
        (-63, [0.0] * 3, "2"),
    ]
    config = MiningConfig(2, 4, Fraction(1, 3), Fraction(1))
    actual = run_mining(spark, rows, 1, config)
    assert actual == brute_force_hard_negatives(rows, 1, config)
    assert any(row[4] == 0 for row in actual)


def test_score_bounds_are_inclusive_for_large_scores(spark):
    unit = 10_000_001
    norms = {
        1: 100 * unit,
        2: 95 * unit + 1,
        3: 95 * unit,
        4: 50 * unit,
        5: 50 * unit - 1,
    }
    rows = [(n, [norm / 256], "ab"[n > 1]) for n, norm in norms.items()]
    rows.append((0, [2_000_000_001 / 256], "a"))
    actual = run_mining(spark, rows, 50)
    assert actual == brute_force_hard_negatives(rows, 50, MiningConfig())
    assert [row[3] for row in actual] == [3, 4]


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [1.0, 1.0], "a"), (2, [0.75, 0.0], "b")]
    invalid_vectors = [
        None,
        [0.9, None],
        [0.9, math.nan],
        [0.9, -math.inf],
        [0.9, 1e300],
    ]
    edge_cases = [
        (50 * n, vector, "b") for n, vector in enumerate(invalid_vectors, start=1)
    ]
    edge_cases += [(None, [0.9], "b"), (3, [0.9], None), rows[1], (2, [0.9], "c")]
    assert run_mining(spark, rows + edge_cases, 50) == [(0, 1, 1, 2, 65536, 49152)]


def test_empty_input_returns_no_rows(spark):
    assert run_mining(spark, [], 1) == []


def test_search_retries_only_windows_with_too_few_matches(spark, monkeypatch):
    window_counts = []
    original_join = threshold_join._join_in_tiles

    def spy_join(windows, n_windows, *args):
        window_counts.append(n_windows)
        return original_join(windows, n_windows, *args)

    monkeypatch.setattr(threshold_join, "_join_in_tiles", spy_join)
    rows = [
        (0, [1.0, 0.0], "a"),
        (1, [0.9, 0.0], "a"),
        (2, [0.0, 1.0], "b"),
        (3, [0.8, 0.05], "b"),
    ]
    assert run_mining(spark, rows, 2, MiningConfig(1, 1)) == brute_force_hard_negatives(
        rows, 2, MiningConfig(1, 1)
    )
    assert window_counts == [2, 1, 1, 2, 1]


def test_prefix_index_omits_suffixes_and_prunes_without_missing_pairs():
    vectors = np.floor(np.random.default_rng(2).normal(size=(2000, 64)) * 32)
    anchors = vectors[:40]
    scores = vectors @ vectors[:40].T
    low = np.full(40, 24_000)
    high = np.full(40, 40_000)
    index = PrefixIndex(vectors, (low / np.linalg.norm(anchors, axis=1)).min())
    row_idx, anchor_idx, actual = index.search(
        anchors, low, high, np.ones(scores.shape, bool)
    )
    assert index.is_omitted[:, -1].mean() > 0.5 and len(actual) < scores.size / 10
    assert np.array_equal(actual, scores[row_idx, anchor_idx])
    assert set(zip(*np.nonzero((scores >= low) & (scores <= high)))) <= set(
        zip(row_idx, anchor_idx)
    )


def test_matches_duckdb_on_sample_embeddings(spark, data_root):
    actual = collect_rows(
        queries.hard_negative_triplets(spark, str(data_root / "sf0.1"))
    )
    assert actual == query_corpus_rows(
        queries_sql.HARD_NEGATIVE_TRIPLETS, data_root / "sf0.1"
    )
    assert len(actual) > 500
