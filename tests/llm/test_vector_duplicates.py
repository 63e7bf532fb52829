"""Test near-duplicate vector detection against brute-force cosine similarity.

The similarity estimator is checked against its theoretical bias and standard error.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, vector_duplicates
from millrace.llm.vector_duplicates import (
    Codebook,
    SearchConfig,
    near_duplicate_vectors,
)
from tests.llm.corpus import reference_components
from tests.support import make_df, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    roots = reference_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, root, n == root)
        for n, root in sorted(roots.items())
    ]


@pytest.mark.parametrize(
    ("dimensions", "cosine"), [(64, 0.95), (64, 0.3), (300, 0.95), (5, 0.95)]
)
def test_estimator_is_unbiased_and_matches_standard_error(dimensions, cosine):
    rng = np.random.default_rng(1)
    z_scores = []
    for seed in range(20):
        codebook = Codebook(band_bits=4, bands=4, seed=seed)
        a = normalize(rng.normal(size=(200, dimensions)))
        first = codebook.encode(a)
        second = codebook.encode(7 * make_vectors_at_cosine(a, cosine, rng))
        estimates = codebook.decode(*first, 0, dimensions) * codebook.decode(
            *second, 1, dimensions
        )
        std_error = codebook.standard_error(
            first[1][:, 0], second[1][:, 1], cosine, dimensions
        )
        z_scores.extend((estimates.sum(axis=1) - cosine) / std_error)
    assert abs(np.mean(z_scores)) < 0.06 and 0.85 < np.std(z_scores) < 1.1


@pytest.mark.usefixtures("any_scale")
def test_every_similar_pair_is_found_and_counted_once(spark):
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(400, 32)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    borderline = make_vectors_at_cosine(
        base[1:60], 0.950001, rng
    ), make_vectors_at_cosine(base[60:120], 0.949999, rng)
    cluster = make_vectors_at_cosine(np.tile(base[200], (300, 1)), 0.975, rng)
    duplicates = np.tile(cluster[:2], (20, 1))
    vectors = rng.permutation(
        np.vstack([base, *chain, *borderline, 5 * cluster, duplicates])
    )
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert collect_rows(
        near_duplicate_vectors(df, SearchConfig(tile_rows=100))
    ) == brute_force_duplicates(vectors)


@pytest.fixture
def recomputed(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each ``_recompute`` call."""
    pair_counts = []
    original_recompute = vector_duplicates._recompute

    def spy_recompute(candidates_df, *args):
        bitmaps = candidates_df.toArrow()["partners"].to_pylist()
        pair_counts.append(int.from_bytes(b"".join(bitmaps)).bit_count())
        return original_recompute(candidates_df, *args)

    monkeypatch.setattr(vector_duplicates, "_recompute", spy_recompute)
    return pair_counts


def test_loose_cluster_compares_only_vectors_far_from_its_centre(spark, recomputed):
    rng = np.random.default_rng(4)
    base = normalize(rng.normal(size=(300, 64)))
    equidistant = make_vectors_at_cosine(np.tile(base[0], (1500, 1)), 0.99, rng)
    noisy = base[1] + rng.normal(0, math.sqrt(0.02 / 64), (1500, 64))
    vectors = rng.permutation(np.vstack([base, equidistant, noisy]))
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert collect_rows(
        near_duplicate_vectors(df, SearchConfig(tile_rows=300))
    ) == brute_force_duplicates(vectors)
    assert sum(recomputed) < 0.05 * math.comb(1500, 2)


def test_pairs_are_not_double_counted_when_bands_exceed_code_length(spark):
    rng = np.random.default_rng(5)
    config = SearchConfig(miss_chance=1e-30, tile_rows=16)
    base = normalize(rng.normal(size=(100, 16)))
    vectors = np.vstack([base, make_vectors_at_cosine(base, 0.951, rng)])
    codebook = config.codebook(len(vectors))
    assert codebook.bands * codebook.band_bits > 8 * codebook.code_bytes(16) == 256
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert collect_rows(near_duplicate_vectors(df, config)) == brute_force_duplicates(
        vectors
    )


def test_large_cluster_of_near_duplicates_takes_linear_work(spark, recomputed):
    rng = np.random.default_rng(3)
    base = normalize(rng.normal(size=(500, 64)))
    cluster = make_vectors_at_cosine(np.tile(base[0], (1500, 1)), 0.999, rng)
    borderline = make_vectors_at_cosine(np.tile(base[0], (5, 1)), 0.951, rng)
    vectors = rng.permutation(np.vstack([base, cluster, cluster[:9], borderline]))
    df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert collect_rows(
        near_duplicate_vectors(df, SearchConfig(tile_rows=400))
    ) == brute_force_duplicates(vectors)
    assert sum(recomputed) < 10 * len(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300] * 2),
        (21, [1e-300] * 2),
        (21, [1e-300] * 2),
        (None, [2.0, 2.0]),
    ]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0] * 2),
        (24, [3.0]),
        (25, [0.5]),
        (None, [1.0, 0.0]),
    ]
    embeddings = make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["id", "node"], F.lit("x"))
    )
    assert collect_rows(near_duplicate_vectors(embeddings)) == [
        *[(None, 0, None, True), (None, 3, 20, False)],
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 3, 20, True), (21, 3, 20, False), (21, 3, 20, False)],
        *[(22, 0, 22, True), (23, 0, 23, True), (24, 1, 24, True), (25, 1, 24, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_df(spark, SCHEMA, [])).collect() == []


def test_lsh_bands_sized_for_a_billion_vectors_find_borderline_pairs():
    rng = np.random.default_rng(2)
    codebook = SearchConfig().codebook(10**9)
    a = normalize(rng.normal(size=(2000, 64)))
    b = make_vectors_at_cosine(a, 0.95, rng)
    first, second = (
        codebook.buckets(codebook.encode(vectors)[0]) for vectors in (a, b)
    )
    assert (first == second).any(axis=1).mean() > 0.999
    assert (first[1:] == second[:-1]).any(axis=1).mean() < 0.005


def test_sample_embeddings_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    embeddings = queries.read_corpus_table(spark, data_dir, "embeddings")
    rows = collect_rows(embeddings, "vec_id", "embedding")
    expected = brute_force_duplicates(np.array([vector for _, vector in rows]))
    assert collect_rows(queries.vector_duplicate_groups(spark, data_dir)) == expected
