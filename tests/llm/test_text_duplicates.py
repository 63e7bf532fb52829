"""Test near-duplicate text detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import likeness, queries, text_duplicates
from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.text_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_texts,
)
from millrace.session import temporary_settings
from millrace.sizing import ROWS_PER_TASK
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    make_documents,
    generate_text,
)
from tests.support import make_df, large_scale_settings, collect_rows


def brute_force_duplicates(texts: dict) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, 1 if words else 0))
        shingles[doc_id] = {b" ".join(words[start : start + 5]) for start in starts}

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 7 * len(a & b) >= 3 * (len(a) + len(b))

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    roots = reference_components(list(shingles), edges)
    return sorted((n, len(shingles[n]), root, n == root) for n, root in roots.items())


def assert_matches_brute_force(spark, texts: list) -> list[tuple]:
    actual = collect_rows(near_duplicate_texts(make_documents(spark, texts)))
    assert actual == brute_force_duplicates(dict(enumerate(texts)))
    return actual


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.usefixtures("any_scale")
def test_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(n % 4, 150), rng.randrange(2, 6), rng)
        for n in range(60)
    ]
    texts += [make_numbered_words("chain", 9 * n, 9 * n + 90) for n in range(12)]
    texts += [
        generate_text(99, 70) + " " + generate_text(100 + n, n) for n in range(30)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  TWO\n",
        "one two",
        "one two three",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_threshold_is_exact_for_short_and_very_long_texts(spark):
    texts = []
    for size in (4, 40, 400, 100_000):
        for prefix, overlap in (("at", size * 3 // 4), ("below", size * 3 // 4 - 1)):
            texts += [
                make_numbered_words(f"{prefix}{size}-", 0, count + 4)
                for count in (size, overlap)
            ]
    actual = assert_matches_brute_force(spark, texts)
    assert [row[3] for row in actual] == [True, False, True, True] * 4


def test_finds_pair_whose_shared_posting_lists_have_other_leaders(spark):
    core = make_numbered_words("core", 0, 44)
    longer_texts = [f"{core} {make_numbered_words(prefix, 0, 20)}" for prefix in "ab"]
    suffixes = [make_numbered_words(prefix, 0, 20) for prefix in "ab"]
    texts = [*longer_texts, *suffixes, f"{core} p q r s", f"{core} w x y z"]
    assert assert_matches_brute_force(spark, texts)[-1][2:] == (4, False)


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Record the number of shingle sets in each tile passed to ``_link_tiles``."""
    sizes = []
    original_link_tiles = text_duplicates._link_tiles

    def spy_link_tiles(tiled_df, config):
        sizes.extend(
            row["count"] for row in tiled_df.groupBy("group", "tile").count().collect()
        )
        return original_link_tiles(tiled_df, config)

    monkeypatch.setattr(text_duplicates, "_link_tiles", spy_link_tiles)
    return sizes


def test_work_scales_roughly_linearly_with_number_of_edited_copies(spark, tiles):
    rng = random.Random(0)
    base = make_numbered_words("w", 0, 150)
    tiled_counts = []
    texts = [apply_random_edits(base, 3, rng) for _ in range(1600)]
    with temporary_settings(spark, {ROWS_PER_TASK.setting: 40_000}):
        assert_matches_brute_force(spark, texts[:800])
        tiled_counts.append(sum(tiles))
        near_duplicate_texts(make_documents(spark, texts))
    assert sum(tiles) - tiled_counts[0] < 2.5 * tiled_counts[0] and max(tiles) < 1000


def test_shared_template_does_not_cause_tile_fan_out(spark, tiles):
    texts = [
        f"{generate_text(0, 100)} {make_numbered_words(f'own{n}-', 0, 22)}"
        for n in range(600)
    ]
    texts += [f"{text} more" for text in texts[:20]]
    with temporary_settings(
        spark, large_scale_settings(rows_per_task=3000, edges_per_task=1000)
    ):
        assert sum(row[3] for row in assert_matches_brute_force(spark, texts)) == 600
    assert sum(tiles) < 3 * len(texts) and max(tiles) < 60


def test_block_of_near_duplicates_is_connected_in_one_pass(monkeypatch):
    comparison_counts = []
    original_estimates = likeness._BottomKSketches.estimates

    def spy_estimates(sketches, index, candidates):
        comparison_counts.append(len(candidates))
        return original_estimates(sketches, index, candidates)

    monkeypatch.setattr(likeness._BottomKSketches, "estimates", spy_estimates)
    values = np.column_stack(
        [np.tile(np.arange(99), (500, 1)), 100 + np.arange(500)]
    ).ravel()
    full_mask = np.ones(500, bool)
    block = likeness.ComparisonBlock(
        values, np.arange(501) * 100, np.arange(500), full_mask, full_mask
    )
    assert (
        len(list(likeness.find_spanning_edges(block, SimilarityConfig(), 30)))
        == 499
        == sum(comparison_counts)
    )


def test_estimates_and_overlaps_match_python_sets():
    rng = random.Random(2)
    sets = [sorted(rng.sample(range(-20, 20), rng.randint(1, 39))) for _ in range(30)]
    block = likeness.ComparisonBlock(
        np.concatenate(sets), lengths_to_offsets([*map(len, sets)]), *[np.ones(30)] * 3
    )
    sketches = likeness._BottomKSketches(block, 8)
    delta_sets = likeness._DeltaEncodedSets(block)
    for i, j in combinations(range(30), 2):
        a, b = set(sets[i]), set(sets[j])
        union = sorted(a | b)[:8]
        assert sketches.estimates(i, np.array([j]))[0] == len(a & b & set(union)) / len(
            union
        )
        assert delta_sets.overlaps(i)[j] == len(a & b)


def test_large_cluster_takes_linear_work(spark, tiles):
    base = generate_text(0, 200)
    texts = [f"{base} own{n}" for n in range(1000)] + [base] * 500
    texts += [f"{generate_text(1, 12)} {generate_text(n, 60)}" for n in range(2, 502)]
    result = near_duplicate_texts(make_documents(spark, texts))
    assert collect_rows(result.filter("kept"), "doc_id") == [
        (n,) for n in [0, *range(1500, 2000)]
    ]
    assert sum(tiles) < 3000


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    first, second, third = (generate_text(n) for n in range(3))
    rows = [
        (1, first),
        (1, first),
        (1, first + " more"),
        (None, first),
        (2, first),
        (2, third),
    ]
    rows += [(None, second), (None, second), (5, None), (5, None), (6, "")]
    documents = make_df(spark, "doc_id long, text string", rows)
    documents = documents.withColumns(
        dict.fromkeys(["size", "name", "row", "kept"], F.lit("x"))
    )
    assert collect_rows(
        near_duplicate_texts(documents), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        (None, 1, False),
        *[(1, 1, True)] * 3,
        *[(2, 1, False), (2, 2, True)],
        *[(5, 5, True)] * 2,
        (6, 6, True),
    ]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert collect_rows(deduplicated_df, "doc_id") == [(None,), (1,), (2,), (5,), (6,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_sketch_filter_threshold_follows_binomial_tail():
    assert SimilarityConfig().least_matches() == 30
    assert SimilarityConfig(sketch_size=2, miss_chance=0.1).least_matches() == 1


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        collect_rows(
            queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_rows(
        queries.text_duplicate_groups(spark, data_dir)
    ) == brute_force_duplicates(texts)
