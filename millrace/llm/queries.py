"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    hard_negatives,
    language,
    licences,
    line_quality,
    mixing,
    packing,
    quality_network,
    repeated_passages,
    spelling,
    text_duplicates,
    url_filter,
    vector_duplicates,
)
from millrace.llm.tokens import Encoder
from millrace.llm.url_filter import ALLOW, BLOCK, SiteRule
from millrace.scratch import materialize
from millrace.sizing import ensure_parallelism
from millrace.sources.tables import table_path

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
# Minimum support as a fraction of pages. Kept low because unwanted sites are rare in a crawl.
URL_RULE_SUPPORT = 0.004
SITE_RULES = (
    SiteRule("net", "/", BLOCK),
    SiteRule("example.net", "/en/", ALLOW),
    SiteRule("example.com", "/de/", BLOCK),
    SiteRule("org", "/fr/", ALLOW),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, including any extra columns.

    ``documents (doc_id, text, lang, source)``, ``labels (doc_id, quality)``,
    ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding, label)``.
    """
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout set. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    documents = ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    return piece_checksums(packing.pack_documents(documents, Encoder(spark)))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content ratio and verdict."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = line_quality.train_line_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return line_quality.with_line_quality(ensure_parallelism(documents), model).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = language.train_language_model(documents.filter(~is_held_out()))
    return language.with_language(ensure_parallelism(documents), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of high quality, training without the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    network = quality_network.train_quality_network(documents, labels)
    predicted = (F.col("score") >= threshold).cast("int")
    return quality_network.with_quality_score(
        ensure_parallelism(documents), network
    ).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words to take from each document for a data mix the size of the corpus."""
    plan = cyclic_mix(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def cyclic_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix with source weights cycling through 1, 2 and 3, capped at three copies."""
    sizes = mixing.document_sizes(documents)
    weights = mixing.cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE)
    return mixing.plan_mix(sizes, mixing.source_targets(sizes, weights))


def text_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    documents = ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    return text_duplicates.near_duplicate_texts(documents)


def vector_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, at a cosine threshold of 0.95."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return vector_duplicates.near_duplicate_vectors(embeddings)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to mined rules.

    Rules are mined from each page's content-based ``label``, excluding the holdout set.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    held_out = is_held_out("page_id").alias("held_out")
    label = url_filter.content_verdict()
    pages = materialize(pages.select("page_id", "url", held_out, label.alias("label")))
    train_pages = pages.filter("NOT held_out").withColumnRenamed("label", "verdict")
    # Allow is the default, and the many allow rules would only outrank the few block rules.
    rules = url_filter.mine_rules(train_pages, URL_RULE_SUPPORT).filter(
        F.col("verdict") == BLOCK
    )
    classified = url_filter.with_mined_verdict(
        url_filter.with_site_rule(pages, SITE_RULES), rules
    )
    verdict = F.coalesce("verdict", "mined_verdict").alias("verdict")
    mining_cols = "mined_rule", "mined_verdict", "held_out", "label"
    return classified.select("page_id", "host", "path", "rule", verdict, *mining_cols)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and best match (unknown if none)."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = licences.with_licences(
        ensure_parallelism(documents), licences.train_licence_model(documents)
    )
    confirmed = F.filter(
        "findings", lambda finding: F.array_contains("families", finding["family"])
    )
    scanned = scanned.withColumn(
        "best", F.coalesce(F.array_max(confirmed), F.array_max("findings"))
    )
    best = F.col("best")
    return scanned.select(
        "doc_id",
        F.array_join("families", ",").alias("families"),
        F.coalesce(best["family"], F.lit(licences.UNKNOWN)).alias("family"),
        *(
            best[name].alias(name)
            for name in ("probability", "similarity", "confirmed")
        ),
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map common words to a more frequent spelling at edit distance 1, and to the chain's root."""
    documents = ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    return spelling.spelling_variants(spelling.extract_letter_runs(documents))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and a hash of the rest."""
    documents = ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return removal_digests(repeated_passages.with_repeats_removed(documents))


def removal_digests(deduplicated: DataFrame) -> DataFrame:
    """Return each document's word counts and a SHA-256 of its whitespace-normalised kept text."""
    normalised = F.regexp_replace(
        F.coalesce("kept_text", F.lit("")), r"\s{2,}+|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalised), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def hard_negative_triplets(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine three hard negatives for each of an anchor's five positives, searching all vectors."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return hard_negatives.mine_hard_negatives(
        embeddings, F.col("vec_id") % anchor_every == 0
    )
