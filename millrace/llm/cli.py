"""Inspect and prepare a training corpus from the command line."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.cli import build_parser, run_command
from millrace.llm import (
    hard_negatives,
    licences,
    mixing,
    packing,
    queries,
    repeated_passages,
    spelling,
    text_duplicates,
    token_counts,
)
from millrace.llm.tokens import Encoder
from millrace.sizing import ensure_parallelism
from millrace.sources.tables import write_and_read_back

REPORTS = {
    "line-quality": queries.line_quality_verdicts,
    "quality-scores": queries.quality_scores,
    "languages": queries.document_languages,
    "urls": queries.url_verdicts,
    "licences": queries.document_licences,
    "text-duplicates": queries.text_duplicate_groups,
    "vector-duplicates": queries.vector_duplicate_groups,
    "spelling-variants": queries.spelling_groups,
    "repeated-passages": queries.passage_removals,
    "hard-negatives": queries.hard_negative_triplets,
}


def report(spark: SparkSession, name: str, *, data: str, output: str) -> DataFrame:
    """Write one filter's per-row results for the tables in a directory, without dropping rows."""
    if name not in REPORTS:
        raise SystemExit(
            f"There is no report {name!r}; there are {', '.join(REPORTS)}."
        )
    return write_and_read_back(REPORTS[name](spark, data), output)


def deduplicate(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    similarity_percent: int = 75,
    shingle_words: int = 5,
) -> DataFrame:
    """Write one document from each group of near-duplicates."""
    if not 0 < similarity_percent <= 100 or shingle_words < 1:
        raise SystemExit(
            "The similarity is 1 to 100 percent, and a shingle has at least one word."
        )
    config = text_duplicates.SimilarityConfig(
        Fraction(similarity_percent, 100), shingle_words
    )
    deduplicated = text_duplicates.drop_near_duplicates(
        ensure_parallelism(spark.read.parquet(documents)), config
    )
    return write_and_read_back(deduplicated, output).agg(
        F.count("*").alias("documents")
    )


def cut_repeats(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    window_words: int = repeated_passages.WINDOW_WORDS,
) -> DataFrame:
    """Remove passages that also appear in an earlier document, and write the result."""
    df = ensure_parallelism(spark.read.parquet(documents))
    cleaned = repeated_passages.with_repeats_removed(df, window_words)
    written = write_and_read_back(
        cleaned.withColumn("text", F.col("kept_text")).drop("kept_text"), output
    )
    return written.agg(
        F.sum("n_words").alias("words"), F.sum("n_removed").alias("removed")
    )


def group_spellings(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
) -> DataFrame:
    """Write each frequent word with its canonical spelling, and show the largest groups."""
    letter_runs = spelling.extract_letter_runs(
        ensure_parallelism(spark.read.parquet(documents)), min_length
    )
    words = spelling.spelling_variants(letter_runs, min_length, min_count, dominance)
    groups = (
        write_and_read_back(words, output)
        .groupBy("root")
        .agg(F.count("*").alias("spellings"))
    )
    return groups.orderBy(F.desc("spellings"), "root")


def mine_negatives(
    spark: SparkSession,
    *,
    embeddings: str,
    anchors: str,
    output: str,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """Write training triplets for anchors selected from the embeddings by a SQL predicate."""
    score_ratios = Fraction(least_percent, 100), Fraction(most_percent, 100)
    config = hard_negatives.MiningConfig(positives, negatives, *score_ratios)
    df = spark.read.parquet(embeddings)
    triplets = hard_negatives.mine_hard_negatives(df, F.expr(anchors), config)
    counts = F.count_distinct("anchor_id").alias("anchors"), F.count("*").alias(
        "triplets"
    )
    return write_and_read_back(triplets, output).agg(*counts)


def train_licences(spark: SparkSession, *, documents: str, model: str) -> None:
    """Train the licence classifier on a corpus and save it to a directory."""
    licences.train_licence_model(spark.read.parquet(documents)).save(spark, model)


def scan_licences(
    spark: SparkSession, *, documents: str, model: str, output: str
) -> DataFrame:
    """Write each document's licence families and findings, as predicted by a saved classifier."""
    df = ensure_parallelism(spark.read.parquet(documents))
    scanned = licences.with_licences(df, licences.LicenceModel.load(spark, model))
    written = write_and_read_back(
        scanned.select("doc_id", "families", "findings"), output
    )
    return written.groupBy("families").agg(F.count("*").alias("documents"))


def mix(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    weight: Sequence[str] = (),
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Write a data mix with word counts allocated by source weight, excluding unlisted sources."""
    weights = spark.createDataFrame(
        _parse_weights(weight), "source string, weight double"
    )
    df = spark.read.parquet(documents)
    sizes = mixing.document_sizes(df)
    if unknown := weights.join(
        sizes.select("source").distinct(), "source", "left_anti"
    ).first():
        raise SystemExit(f"No document has the source {unknown['source']!r}.")
    targets = mixing.source_targets(sizes, weights, max_copies=max_copies)
    mixed = mixing.apply_mix(df, mixing.plan_mix(sizes, targets, seed))
    return (
        write_and_read_back(mixed, output)
        .groupBy("source")
        .agg(F.count("*").alias("documents"))
    )


def pack(
    spark: SparkSession,
    *,
    documents: str,
    output: str,
    end_id: int,
    tokenizer: str | None = None,
    length: int = 1024,
) -> DataFrame:
    """Write the documents as packed token id sequences, padded with the end-of-document id."""
    df = ensure_parallelism(spark.read.parquet(documents))
    chunks = packing.pack_documents(df, Encoder(spark, tokenizer), length, end_id)
    sequences = write_and_read_back(
        packing.assemble_sequences(chunks, length, end_id), output
    )
    return sequences.agg(
        F.count("*").alias("sequences"), F.sum("n_tokens").alias("tokens")
    )


def count_tokens(
    spark: SparkSession,
    *,
    files: str,
    output: str,
    separator_id: int,
    id_bytes: int = 2,
) -> DataFrame:
    """Write the start offset and length of each document in flat little-endian token files."""
    counts = token_counts.count_document_tokens(
        spark, files, separator_id, f"<u{id_bytes}"
    )
    index = write_and_read_back(counts, output)
    return index.agg(F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens"))


COMMANDS = (
    report,
    deduplicate,
    cut_repeats,
    group_spellings,
    mine_negatives,
    train_licences,
    scan_licences,
    mix,
    pack,
    count_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of ``COMMANDS``. Each writes Parquet to a directory that must not already exist."""
    run_command(build_parser("millrace.llm", __doc__, COMMANDS), argv)


def _parse_weights(assignments: Sequence[str]) -> list[tuple[str, float]]:
    usage_error = SystemExit(
        "Give --weight SOURCE=NUMBER, above 0, for each source of the mix."
    )
    try:
        pairs = (assignment.rsplit("=", 1) for assignment in assignments)
        weights = [(source, float(value)) for source, value in pairs]
    except ValueError:
        raise usage_error from None
    if not weights or not all(0 < weight < math.inf for _, weight in weights):
        raise usage_error
    return weights
