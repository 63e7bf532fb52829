"""Suggest an author keyword from a publication's title and abstract.

The model is a decision list (Yarowsky, 1994). Each rule maps a unigram or bigram to a keyword with
a confidence score, and the highest-confidence matching rule determines the suggestion. Training
only requires counting, and the model is a human-readable table.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions.text import terms
from millrace.functions.values import append_null
from millrace.operators.citations.keywords import keyword_set
from millrace.operators.citations.records import abstract, get_latest_records, title
from millrace.sizing import broadcast_if_small, ensure_parallelism

CANDIDATE_COUNT = 50
# Pseudocount of negative examples added to every rule, so rare terms get low confidence.
SMOOTHING = 5
# IDs ending in one of these digits are held out from training to measure accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "5")

RULE_SCHEMA = "term string, suggestion string, confidence double, text_count bigint"

# This term is added to every text, so its rule is the fallback: the most frequent candidate.
_FALLBACK_TERM = ""


def build_examples(records: DataFrame) -> DataFrame:
    """Return each publication's ``text`` and ``keywords`` with an ``is_training`` flag."""
    text = F.concat_ws(" ", title(), abstract()).alias("text")
    has_keywords = F.size("keywords") > 0
    is_training = has_keywords & ~F.right("pmid", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    return get_latest_records(records, text, keyword_set()).select(
        "pmid", "text", "keywords", is_training.alias("is_training")
    )


def learn_rules(training: DataFrame) -> DataFrame:
    """Learn rules for the most frequent keywords.

    Only the fallback rule and rules with a higher confidence are returned.
    """
    keyword_counts = (
        training.select(F.explode("keywords").alias("keyword"))
        .groupBy("keyword")
        .count()
    )
    candidates = dict(
        keyword_counts.orderBy(F.desc("count"), "keyword").take(CANDIDATE_COUNT)
    )
    fallback_confidence = max(candidates.values(), default=0) / (
        training.count() + SMOOTHING
    )

    # Also count every text under a null keyword to get each term's document frequency.
    labels = F.array_intersect("keywords", F.lit(list(candidates)))
    counts = (
        ensure_parallelism(training)
        .select(append_null(labels).alias("labels"), _extract_ngrams().alias("cues"))
        .select("cues", F.explode("labels").alias("keyword"))
        .select("keyword", F.explode("cues").alias("term"))
        .groupBy("term", "keyword")
        .count()
    )
    sort_key = F.struct((-F.col("count")).alias("minus_count"), "keyword")
    top_candidate = F.min(F.when(F.isnotnull("keyword"), sort_key))
    rules = counts.groupBy("term").agg(
        top_candidate["keyword"].alias("suggestion"),
        (-top_candidate["minus_count"] / (F.max("count") + SMOOTHING)).alias(
            "confidence"
        ),
        F.max("count").alias("text_count"),
    )
    return rules.filter(
        (F.col("term") == _FALLBACK_TERM) | (F.col("confidence") > fallback_confidence)
    )


def suggest_keywords(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace each row's ``text`` with a ``suggestion``, which is null only if no rules exist."""
    passthrough_columns = [name for name in texts.columns if name != "text"]
    return (
        ensure_parallelism(texts)
        .select(*passthrough_columns, F.explode(_extract_ngrams()).alias("term"))
        .join(broadcast_if_small(rules), "term", "left")
        .filter(F.isnotnull("suggestion") | (F.col("term") == _FALLBACK_TERM))
        .groupBy(*passthrough_columns)
        .agg(F.max_by("suggestion", F.struct("confidence", "term")).alias("suggestion"))
    )


def score(examples: DataFrame, rules: DataFrame) -> DataFrame:
    """Suggest keywords for non-training ``build_examples`` rows and evaluate the labeled ones."""
    is_holdout = F.size("keywords") > 0
    is_correct = F.coalesce(
        F.array_contains("keywords", F.col("suggestion")), F.lit(False)
    )
    return suggest_keywords(examples.select("pmid", "keywords", "text"), rules).select(
        "pmid",
        is_holdout.alias("held_out"),
        "suggestion",
        F.when(is_holdout, is_correct).alias("is_correct"),
    )


def accuracy(scored: DataFrame) -> Row:
    """Return the number of held-out publications and the fraction with a correct suggestion."""
    return scored.agg(
        F.count("is_correct").alias("held_out_count"),
        F.avg(F.col("is_correct").cast("double")).alias("correct_share"),
    ).first()


def _extract_ngrams() -> Column:
    """Return the distinct unigrams and bigrams in ``text``, plus the fallback term."""
    unigrams = terms(F.coalesce("text", F.lit("")))
    padded_text = F.concat(F.lit(" "), F.array_join(unigrams, " "))
    bigrams = F.regexp_extract_all(padded_text, F.lit(r" (?=([^ ]++ [^ ]++))"))
    return F.array_distinct(F.concat(F.array(F.lit(_FALLBACK_TERM)), unigrams, bigrams))
