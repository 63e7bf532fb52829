"""Test spelling variants against a brute-force pairwise comparison. All words are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, queries_sql, spelling
from millrace.llm.spelling import AlphabetConfig, extract_letter_runs, spelling_variants
from tests.llm.corpus import EDGE_CASE_TEXTS, query_corpus_rows
from tests.support import make_df, sort_rows, collect_rows


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted([a, b], key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        a != b
        and len(b) - len(a) < 2
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def brute_force_spellings(
    words: list, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = Counter(word for word in words if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return sort_rows(
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )


def make_words_df(spark, words: list):
    return make_df(spark, "word string", [(word,) for word in words])


@pytest.mark.parametrize(
    "alphabet", [AlphabetConfig(), AlphabetConfig(symbols=2, crowd=12)]
)
def test_dense_multi_script_vocabulary_matches_brute_force(spark, alphabet):
    rng = random.Random(0)
    vocabulary = (
        "".join(rng.choices("abéÿ漢𝛼", k=rng.randint(1, 5))) for _ in range(900)
    )
    words = [
        word for word in vocabulary for _ in range(rng.choice([1, 2, 2, 4, 9, 20]))
    ]
    result = spelling_variants(
        make_words_df(spark, [*words, None, ""]), 0, 2, alphabet=alphabet
    )
    assert collect_rows(result) == brute_force_spellings(words, 0, 2)


def test_handles_ties_chains_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("abc", k=4000))
    counts = {
        "tiedb": 6,
        "tieda": 6,
        "tiedc": 3,
        "close": 5,
        "clone": 3,
        "rarer": 2,
        "lone": 9,
    }
    counts |= {"chain" + "x" * step: 3 << step for step in range(7)}
    counts |= {
        long_word: 8,
        long_word[:2000] + long_word[2001:]: 4,
        "d" + long_word[1:]: 3,
        long_word + "dd": 3,
    }
    words = list(Counter(counts).elements())
    actual = collect_rows(spelling_variants(make_words_df(spark, words)))
    assert actual == brute_force_spellings(words)
    assert ("tiedc", "tieda", "tieda", 3, 2, 6) in actual
    assert ("clone", None, "clone", 3, 1, None) in actual
    assert ("chain", "chainx", "chainxxxxxx", 3, 1, 6) in actual


@pytest.mark.usefixtures("as_if_large")
def test_skewed_hash_bucket_is_not_expanded_into_all_pairs(spark, monkeypatch):
    letters = [chr(code_point) for code_point in range(0x4E00, 0x4F00)]
    symbols, _ = spelling._hash_to_symbols(pa.array(letters), AlphabetConfig().symbols)
    colliding = [
        letter for letter, symbol in zip(letters, symbols) if symbol == symbols[0]
    ][:5]
    words = ["".join(word) for word in product(colliding, repeat=4)] + [
        "a" + colliding[0] * 3
    ]
    words_df = make_words_df(spark, words)
    alphabet = AlphabetConfig(crowd=100)
    result = spelling_variants(words_df, 1, 1, alphabet=alphabet)
    assert collect_rows(result) == brute_force_spellings(words, 1, 1)

    monkeypatch.setattr(F, "levenshtein", lambda *_: F.lit(1))
    candidates = spelling.find_similar_words(
        words_df.withColumn("n", F.lit(1)), alphabet
    )
    assert candidates.count() < len(words) ** 2 / 2


def test_generated_codes_match_full_one_edit_neighbourhood():
    word, symbols = (1, 1, 3, 2), (1, 2, 3)
    neighbours = {word[:i] + word[i + 1 :] for i in range(4)}
    for i, symbol, skipped in product(range(5), symbols, (0, 1)):
        neighbours.add((*word[:i], symbol, *word[i + skipped :]))
    codes, counts = spelling._codes_within_one_edit(
        np.array([word], np.uint64), len(symbols)
    )
    expected = sorted(
        sum(digit * 5**i for i, digit in enumerate(digits)) for digits in neighbours
    )
    assert (codes.tolist(), counts.tolist()) == (expected, [len(expected)])


def test_letter_runs_handle_edge_cases_duplicate_rows_and_column_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "ÉCOLE×s, Word-WORDS; naïve9abcdeŒabcd")] * 2,
    ]
    documents = make_df(spark, "doc_id long, text string", rows)
    colliding_df = documents.withColumns(
        dict.fromkeys(["word", "run", "n"], F.lit("x"))
    )
    words = ["École×s", "words", "naïve", "abcde"] * 2
    words += [
        "break",
        "separators",
        "inside",
        "stanbul",
        "endoftext",
        "spaces",
        "x" * 30_000,
    ]
    assert collect_rows(extract_letter_runs(colliding_df), "word") == sort_rows(
        (word,) for word in words
    )
    result = spelling_variants(
        extract_letter_runs(colliding_df).withColumn("n", F.lit("x")), min_count=1
    )
    assert collect_rows(result) == brute_force_spellings(words, min_count=1)


def test_empty_input_returns_no_rows(spark):
    assert spelling_variants(make_words_df(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, data_root):
    actual = collect_rows(queries.spelling_groups(spark, str(data_root / "sf0.001")))
    assert actual and actual == query_corpus_rows(
        queries_sql.SPELLING_GROUPS, data_root / "sf0.001"
    )
