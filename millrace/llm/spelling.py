"""Group spelling variants by neighbourhood generation over a reduced alphabet (Boytsov, 2011).

Letters are hashed to a small set of symbols. Two words at edit distance 1 map to reduced words at
edit distance at most 1, and the alphabet is small enough to enumerate all such neighbours. These
are joined to the reduced vocabulary, and the candidate pairs are verified on the original words.

The join key of a reduced word is its ``code``: an integer whose digits are its symbols. An edit
updates the code in constant time, so even a very long word takes linear work. Integer overflow can
only add false positives. Most codes match no word, and a bounded-size bitmap filters those out
before the join. Each pair is joined and verified in one direction only.

Hot codes, which are shared by many words, are joined only to codes that aren't hot. Words with hot
codes are matched recursively with twice as many symbols, so two large groups are never joined.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.llm import arrays
from millrace.operators.skew import find_hot_keys, lookup_join, salted_join
from millrace.scratch import materialize, measured, materialize_with_metrics
from millrace.sizing import (
    hint_hash_join,
    can_broadcast,
    row_count,
    get_shuffle_partitions,
)

_LETTER = r"[A-Za-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CODES_PER_BATCH = 1 << 19
_BITMAP_BITS_PER_WORD = 16
_MAX_BITMAP_BITS = 1 << 26


class AlphabetConfig(NamedTuple):
    """The reduced alphabet size (``symbols``) and the word count that makes a code hot (``crowd``).

    Both affect performance only, never the result.
    """

    symbols: int = 8
    crowd: int = 256


def extract_letter_runs(documents: DataFrame, min_length: int = 5) -> DataFrame:
    """Return one ``(doc_id, word)`` row per run of at least ``min_length`` Latin-1 letters.

    A-Z is lower-cased. Texts are never truncated, and null or empty texts produce no rows.
    Duplicate rows are each processed, and the id may be null. Other columns are ignored.
    """
    runs = F.regexp_extract_all(
        "text", F.lit(f"{_LETTER}{{{max(min_length, 1)},}}+"), 0
    )
    # Most words are already lower case, and checking is much cheaper than translating them.
    run = F.col("run")
    word = F.when(F.lower(run) == run, run).otherwise(
        F.translate(run, _CAPITALS, _CAPITALS.lower())
    )
    exploded = documents.select("doc_id", F.explode(runs).alias("run"))
    return exploded.select("doc_id", word.alias("word"))


def spelling_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    alphabet: AlphabetConfig = AlphabetConfig(),
) -> DataFrame:
    """Group spelling variants, given one row per occurrence of a ``word``.

    Returns a row for each word with at least ``min_length`` code points and a frequency ``n`` of at
    least ``min_count``. ``n_near`` counts such words at Levenshtein distance 1, in code points. The
    most frequent of them, with ties broken by the smallest word, is the word's ``form`` if its
    frequency ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is
    the canonical spelling at the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are skipped, and words may be of any length. Empty input returns no rows.
    Other columns are ignored.
    """
    if dominance < 2:
        raise ValueError("A form must be at least twice as common as its variants.")
    vocabulary = materialize(
        occurrences.groupBy("word").agg(F.count("*").alias("n"))
        # A single predicate avoids pushdown below the aggregate, which computes every word twice.
        .filter(F.when(F.col("n") >= min_count, F.length("word")) >= max(min_length, 1))
    )
    best_match = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias(
        "best"
    )
    similar_words = find_similar_words(vocabulary, alphabet)
    neighbour_stats = similar_words.groupBy("word").agg(
        F.count("*").alias("count"), best_match
    )
    form_n = -F.col("best.rarity")
    has_form = form_n >= dominance * F.col("n")
    words = materialize(
        vocabulary.join(neighbour_stats.hint("merge"), "word", "left").select(
            "word",
            F.when(has_form, F.col("best.near")).alias("form"),
            "n",
            F.zeroifnull("count").alias("n_near"),
            F.when(has_form, form_n).alias("form_n"),
        )
    )
    root = F.coalesce("root", "word").alias("root")
    resolved = words.join(
        hint_hash_join(_resolve_canonical_forms(words)), "word", "left"
    )
    return resolved.select("word", "form", root, "n", "n_near", "form_n")


def find_similar_words(
    vocabulary: DataFrame, alphabet: AlphabetConfig = AlphabetConfig()
) -> DataFrame:
    """Pair each ``word`` with every ``near`` word at edit distance 1 and its frequency ``near_n``.

    ``vocabulary (word, n)`` must contain distinct, non-empty words.
    """
    if alphabet.symbols < 2 or alphabet.crowd < 2:
        raise ValueError(
            "An alphabet has at least two symbols, and a crowd at least two words."
        )
    words = measured(_with_codes(vocabulary, alphabet.symbols))
    join_hint = "broadcast" if can_broadcast(words) else "shuffle_hash"
    bitmap = _build_code_bitmap(words)
    hot_codes = measured(
        words.groupBy("code").count().filter(F.col("count") >= alphabet.crowd)
    )
    has_hot_codes = row_count(hot_codes) > 0
    if has_hot_codes:
        flagged = lookup_join(words, hot_codes, ["code"], "left")
        words = materialize(
            flagged.withColumn("crowded", F.isnotnull("count")).drop("count")
        )
    else:
        words = words.withColumn("crowded", F.lit(False))

    def join_words(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        hot_keys = find_hot_keys(lookup, [key]) if has_hot_codes else None
        return salted_join(
            lookup.hint(join_hint),
            df.hint("merge") if hot_keys else df,
            [key],
            hot_keys,
        )

    reduced_words = words.groupBy("digest", "code", "crowded").agg(
        F.min("word").alias("word")
    )
    neighbours = words.selectExpr(
        "code", "word AS near", "n AS near_n", "crowded AS near_crowded"
    )
    probe_codes = _generate_candidate_codes(reduced_words, alphabet.symbols, bitmap)
    candidates = join_words(probe_codes, neighbours, "code").filter(
        "NOT (crowded AND near_crowded)"
    )
    candidates = candidates.select("digest", "is_own", "near", "near_n")
    directions = (
        "struct(word, near, near_n)",
        "struct(near AS word, word AS near, n AS near_n)",
    )
    pairs = (
        join_words(candidates, words.select("digest", "word", "n"), "digest")
        .filter(
            F.expr("NOT is_own OR word < near")
            & (F.levenshtein("word", "near", 1) == 1)
        )
        .select(F.inline(F.array(*map(F.expr, directions))))
    )
    if not has_hot_codes:
        return pairs
    larger_alphabet = alphabet._replace(symbols=2 * alphabet.symbols)
    return pairs.unionByName(
        find_similar_words(words.filter("crowded"), larger_alphabet)
    )


def _resolve_canonical_forms(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form.

    Uses pointer jumping, which doubles the number of hops on each iteration.
    """
    pointers = measured(
        words.filter(F.isnotnull("form")).selectExpr("word", "form AS root")
    )
    while True:
        next_hops = pointers.selectExpr("word AS root", "root AS further")
        if can_broadcast(pointers):
            joined = pointers.join(F.broadcast(next_hops), "root", "left")
        else:
            joined = salted_join(
                pointers, next_hops, ["root"], find_hot_keys(pointers, ["root"]), "left"
            )
        root = F.coalesce("further", "root")
        has_changed = F.isnotnull("further")
        pointers, metrics = materialize_with_metrics(
            joined.select("word", root.alias("root"), has_changed.alias("moved")),
            moved=F.count_if("moved"),
        )
        if not metrics["moved"]:
            return pointers


def _with_codes(vocabulary: DataFrame, n_symbols: int) -> DataFrame:
    """Add each word's ``code``, and a ``digest`` of its reduced word to resolve code collisions."""

    def encode_words(words: pa.Array) -> dict:
        digits, offsets = _hash_to_symbols(words, n_symbols)
        lengths = np.diff(offsets)
        positions = arrays.ranges(np.zeros_like(lengths), lengths)
        terms = {
            "code": digits * _powers(n_symbols, lengths.max())[positions],
            "digest": arrays.mix64(arrays.mix64(positions) + digits),
        }
        return {
            name: arrays.segment_sums(terms[name].view(np.int64), offsets)
            for name in terms
        }

    words = vocabulary.selectExpr("word AS text", "n")
    encoded = arrays.with_text_columns(words, encode_words, "code long, digest long")
    return encoded.withColumnRenamed("text", "word")


def _build_code_bitmap(words: DataFrame) -> np.ndarray:
    """Build a membership bitmap indexed by the low bits of each code, capped at 8 MB."""
    n_bits = min(
        _BITMAP_BITS_PER_WORD << max(row_count(words), 3).bit_length(), _MAX_BITMAP_BITS
    )
    cells = words.groupBy(F.expr(f"(code & {n_bits - 1}) div 64").alias("cell"))
    bitmasks = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(code & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _generate_candidate_codes(
    reduced_words: DataFrame, n_symbols: int, bitmap: np.ndarray
) -> DataFrame:
    """Generate each ``code`` within one edit of a reduced ``word`` that passes the bitmap filter.

    Only codes greater than or equal to the word's own code are emitted.
    """

    def generate_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digits, offsets = _hash_to_symbols(batch["word"], n_symbols)
            lengths = np.diff(offsets)
            own_codes = batch["code"].to_numpy()
            for length in np.unique(lengths):
                same_length = np.flatnonzero(lengths == length)
                batch_size = max(1, _CODES_PER_BATCH // (2 * length * n_symbols))
                for rows in np.split(
                    same_length, range(batch_size, len(same_length), batch_size)
                ):
                    digit_matrix = digits[offsets[rows, None] + np.arange(length)]
                    codes, counts = _codes_within_one_edit(digit_matrix, n_symbols)
                    row_idx = np.repeat(rows, counts)
                    may_exist = (
                        bitmap[(codes >> 3) & (len(bitmap) - 1)] >> (codes & 7) & 1
                    )
                    candidate_idx = np.flatnonzero(
                        may_exist & (codes >= own_codes[row_idx])
                    )
                    codes = codes[candidate_idx]
                    row_idx = row_idx[candidate_idx]
                    cols = batch.select(["digest", "crowded"]).take(row_idx).columns
                    yield pa.record_batch(
                        [*cols, codes, codes == own_codes[row_idx]], schema.names
                    )

    schema = StructType.fromDDL(
        "digest long, crowded boolean, code long, is_own boolean"
    )
    repartitioned = reduced_words.repartition(
        get_shuffle_partitions(reduced_words.sparkSession), "digest"
    )
    return repartitioned.mapInArrow(generate_codes, schema)


def _hash_to_symbols(words: pa.Array, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each code point to a 1-based symbol, and return the symbols and the word offsets."""
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    offsets = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
    return arrays.mix64(code_points) % np.uint64(n_symbols) + np.uint64(1), offsets


def _base(n_symbols: int) -> int:
    """Return a base greater than every digit. It is odd so that it is invertible modulo 2**64."""
    return (n_symbols + 1) | 1


def _powers(n_symbols: int, count: int) -> np.ndarray:
    return np.uint64(_base(n_symbols)) ** np.arange(count, dtype=np.uint64)


def _codes_within_one_edit(
    digits: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes within one edit of each row of digits, and the count per row."""
    n_rows, length = digits.shape
    base = _base(n_symbols)
    powers = _powers(n_symbols, length + 1)
    prefixes = np.zeros((n_rows, length + 1), np.uint64)
    np.cumsum(digits * powers[:-1], axis=1, out=prefixes[:, 1:])
    suffixes = prefixes[:, -1:] - prefixes
    symbol_terms = powers[:, None] * np.arange(1, n_symbols + 1, dtype=np.uint64)

    deleted = prefixes[:, :-1] + suffixes[:, 1:] * np.uint64(pow(base, -1, 1 << 64))
    replaced = (prefixes[:, :-1] + suffixes[:, 1:])[:, :, None] + symbol_terms[:-1]
    inserted = (prefixes + suffixes * np.uint64(base))[:, :, None] + symbol_terms
    codes = np.sort(
        np.hstack([part.reshape(n_rows, -1) for part in (deleted, replaced, inserted)])
    )
    is_new = np.ones(codes.shape, bool)
    is_new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    return codes[is_new].view(np.int64), is_new.sum(axis=1)
