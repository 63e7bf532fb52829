"""Licence notice detection with a paragraph classifier.

A sparse multinomial logistic regression over unigrams and bigrams predicts a paragraph's licence
family, or unknown. Positive examples are notices augmented with word dropout and corpus context.
Negative examples are unlisted licences, passing mentions and paragraphs sampled from the corpus.
Held-out phrasings are used to calibrate the probabilities and the bias of the unknown class.

A prediction is confirmed if the paragraph contains most of one of that family's templates. Template
matching ignores versions and stop words, and replaces every name of the family with a placeholder.
If a template contains the placeholder, a bigram that includes it must also match, so shared
boilerplate alone cannot confirm a prediction.

Training uses Spark ML. Inference uses column expressions and needs no shuffle.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, pairwise, product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.values import constant, hashed_fraction
from millrace.llm import licence_notices as wording
from millrace.operators.columns import compute_once
from millrace.scratch import materialize
from millrace.sources.folders import Folder

UNKNOWN = "unknown"
# A paragraph ends at an empty line, or with a line that ends a sentence. Wrapped lines stay joined.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

_NAME_PLACEHOLDER = "§"
_STOP_WORD_PATTERN = r"\b(?:a|an|the|of|gnu|license|version|v|v?\d+)\b "
_DISCLAIMER_PATTERN = rf"\b(?:{'|'.join(wording.DISCLAIMERS)})\b(?: \S+){{0,10}}"
_MODEL_FILE = "licence-model.json"
_NOTICE_VARIANTS = 12
_GRANT_VARIANTS = 2
_CONTEXT_COUNT = 192
_WORD_DROPOUT_RATE = 0.08
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_LOGIT_OFFSETS = (-4.0, -3.0, -2.0, -1.0, 0.0, 1.0, 2.0)
_SEED_SCHEMA = "struct<label: int, notice: string, variants: int, aside: boolean>"
_TEMPLATE_SCHEMA = (
    "struct<pairs: array<string>, deciding: array<string>, is_weak: boolean>"
)


class LicenceModel(NamedTuple):
    """Calibrated ``intercepts`` and n-gram ``weights`` per class; the first class is unknown.

    ``templates`` holds the bigrams of each family's notices. ``names`` holds two regexes per
    family: the first matches other families' longer names that contain one of its names, and the
    second matches its own names.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[dict]]
    names: dict[str, list[str]]

    def save(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, folder).publish_json(_MODEL_FILE, self._asdict())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LicenceModel":
        return cls(**Folder(spark, folder).read_json(_MODEL_FILE))


def train_licence_model(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = wording.NOTICES,
    names: Mapping[str, Sequence[str]] = wording.NAMES,
    hard_negatives: Sequence[str] = wording.HARD_NEGATIVES,
    corpus_paragraphs: int = 2000,
    context_chars: int = 200,
) -> LicenceModel:
    """Train the classifier, sampling up to ``corpus_paragraphs`` paragraphs as negative examples.

    Half of the notices are followed by ``context_chars`` characters of a sampled paragraph.
    """
    spark = documents.sparkSession
    classes = [UNKNOWN, *notices]
    patterns = {family: _name_patterns(family, names) for family in notices}
    templates = _build_templates(spark, notices, patterns)
    seeds = _create_literal_df(
        spark,
        list(_generate_seed_examples(notices, names, hard_negatives)),
        _SEED_SCHEMA,
    )
    seed_ngrams = seeds.select(_let(_tokenize(F.col("notice")), _ngrams))
    vocabulary = sorted(
        {ngram for (ngrams,) in seed_ngrams.collect() for ngram in ngrams}
    )

    negatives = _sample_negative_paragraphs(documents, notices, corpus_paragraphs)
    examples = materialize(_build_training_examples(seeds, negatives, context_chars))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    classifier = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.8,
        standardization=False,
        maxIter=50,
    ).fit(vectorizer.transform(examples.filter(~F.col("aside")).coalesce(1)))
    coefficients = classifier.coefficientMatrix.toArray().T.tolist()
    weights = {
        ngram: coefs for ngram, coefs in zip(vocabulary, coefficients) if any(coefs)
    }
    intercepts = classifier.interceptVector.toArray().tolist()
    model = LicenceModel(classes, intercepts, weights, templates, patterns)
    return _calibrate(model, examples.filter("aside"))


def with_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    nearby_paragraphs: int = 8,
) -> DataFrame:
    """Classify every paragraph of each row's full ``text``.

    Adds two columns, replacing any of the same name. For each paragraph not classified as unknown,
    ``findings`` lists the most likely ``family``, plus any other that scores above unknown and is
    ``confirmed``. Each finding includes the zero-based ``paragraph_no``, the ``probability``
    relative to unknown, and ``similarity``: the largest fraction of any of the family's templates
    that the paragraph contains.

    ``families`` lists the distinct confirmed families, sorted. A notice flagged ``is_weak``, such
    as "All rights reserved", is excluded if there is a strong notice within ``nearby_paragraphs``.

    Both arrays are empty for null or empty text, and duplicate rows get identical results. Ties go
    to unknown, then to the family listed first. Empty input produces an empty DataFrame.
    """
    families = constant(model.classes, "array<string>")
    templates = constant(model.templates, f"map<string, array<{_TEMPLATE_SCHEMA}>>")

    def classify_paragraph(paragraph: Column, paragraph_no: Column) -> Column:
        def classify_words(words: Column) -> Column:
            return _let(
                _logits(model, words),
                lambda logits: build_findings(logits, words, paragraph_no),
            )

        return _let(_tokenize(paragraph), classify_words)

    def build_findings(logits: Column, words: Column, paragraph_no: Column) -> Column:
        def build_finding(logit: Column, class_index: Column) -> Column:
            family = families[class_index]
            probability = 1 / (1 + F.exp(logits[0] - logit))
            is_top_class = (
                class_index == F.array_position(logits, F.array_max(logits)) - 1
            )

            def confirm_prediction(scores: Column) -> Column:
                matches = F.filter(
                    scores, lambda score: score["share"] >= min_similarity
                )
                finding = F.struct(
                    (F.size(matches) > 0).alias("confirmed"),
                    probability.alias("probability"),
                    F.array_max(scores["share"]).alias("similarity"),
                    family.alias("family"),
                    paragraph_no.alias("paragraph_no"),
                    F.coalesce(F.array_min(matches["is_weak"]), F.lit(False)).alias(
                        "is_weak"
                    ),
                )
                return F.when(is_top_class | (F.size(matches) > 0), finding)

            scores = _score_templates(
                templates[family], _template_bigrams(words, family, model.names)
            )
            is_predicted = (logit > logits[0]) & (probability >= min_probability)
            return F.when(is_predicted, _let(scores, confirm_prediction))

        is_known = F.array_max(logits) > logits[0]
        return F.when(is_known, F.array_compact(F.transform(logits, build_finding)))

    def resolve_families(strong_paragraph_nos: Column) -> Column:
        def should_include(finding: Column) -> Column:
            paragraph_no = finding["paragraph_no"]
            nearby = F.sequence(
                paragraph_no - nearby_paragraphs, paragraph_no + nearby_paragraphs
            )
            return finding["confirmed"] & ~(
                finding["is_weak"] & F.arrays_overlap(nearby, strong_paragraph_nos)
            )

        return F.sort_array(
            F.array_distinct(F.filter("findings", should_include)["family"])
        )

    findings = F.flatten(
        F.array_compact(F.transform(_split_paragraphs(), classify_paragraph))
    )
    strong_findings = F.filter(
        "findings", lambda finding: finding["confirmed"] & ~finding["is_weak"]
    )
    with_findings = compute_once(documents, "findings", findings)
    return with_findings.withColumn(
        "families", _let(strong_findings["paragraph_no"], resolve_families)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _split_paragraphs() -> Column:
    return F.split(F.coalesce("text", F.lit("")), PARAGRAPH_BREAK)


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}0-9]+"), 0)


def _bigrams(words: Column) -> Column:
    def pair_adjacent(tokens: Column) -> Column:
        return F.transform(
            tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
        )

    return F.array_distinct(F.array_compact(_let(words, pair_adjacent)))


def _ngrams(words: Column) -> Column:
    return F.concat(words, _bigrams(words))


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(rows, f"array<{schema}>"))
    )


def _name_patterns(family: str, names: Mapping[str, Sequence[str]]) -> list[str]:
    def normalize(name: str) -> str:
        return re.sub(
            _STOP_WORD_PATTERN, "", " ".join(re.findall(r"[^\W_]+", name.lower())) + " "
        ).strip()

    family_names = set(map(normalize, names.get(family, ())))
    other_names = set(map(normalize, chain(*names.values()))) - family_names
    longer_names = {
        other
        for other in other_names
        if any(f" {name} " in f" {other} " for name in family_names)
    }
    sorted_groups = (
        sorted(group, key=lambda name: (-len(name), name))
        for group in (longer_names, family_names)
    )
    return [rf"\b(?:{'|'.join(group) or '(?!)'})\b" for group in sorted_groups]


def _template_bigrams(
    words: Column, family: Column, name_patterns: Mapping[str, list[str]]
) -> Column:
    """Return the normalized bigrams used to compare a text with a family's templates."""
    patterns = constant(name_patterns, "map<string, array<string>>")[family]
    text = F.concat(F.array_join(words, " "), F.lit(" "))
    replacements = (
        (_DISCLAIMER_PATTERN, "-"),
        (_STOP_WORD_PATTERN, ""),
        (patterns[0], "-"),
        (patterns[1], _NAME_PLACEHOLDER),
    )
    for pattern, replacement in replacements:
        text = F.regexp_replace(text, pattern, replacement)
    return _bigrams(F.split(F.trim(text), " "))


def _build_templates(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]],
    name_patterns: Mapping[str, list[str]],
) -> dict[str, list[dict]]:
    """Build each family's templates from its notices and the standard grant phrases."""
    grants = [grant.format(_NAME_PLACEHOLDER) for grant in wording.GRANTS]
    rows = [
        {"family": family, "text": text}
        for family in notices
        for text in (*notices[family], *grants)
    ]
    words = _tokenize(F.col("text"))
    is_grant = F.col("text").endswith(_NAME_PLACEHOLDER)
    words = F.when(is_grant, F.array_append(words, _NAME_PLACEHOLDER)).otherwise(words)
    texts = _create_literal_df(spark, rows, "struct<family: string, text: string>")
    templates = {family: [] for family in notices}
    with_bigrams = texts.select(
        "*", _template_bigrams(words, F.col("family"), name_patterns)
    )
    for family, text, bigrams in with_bigrams.collect():
        anchor_bigrams = [
            bigram for bigram in bigrams if _NAME_PLACEHOLDER in bigram
        ] or bigrams
        is_weak = text in wording.WEAK_NOTICES
        templates[family].append(
            {"pairs": bigrams, "deciding": anchor_bigrams, "is_weak": is_weak}
        )
    return templates


def _score_templates(templates: Column, bigrams: Column) -> Column:
    """Score each template by the fraction of its bigrams present, or 0 if no ``deciding`` one is."""

    def score_all(text_bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            containment = F.size(
                F.array_intersect(template["pairs"], text_bigrams)
            ) / F.size(template["pairs"])
            containment = F.when(
                F.arrays_overlap(template["deciding"], text_bigrams), containment
            ).otherwise(0.0)
            return F.struct(
                containment.alias("share"), template["is_weak"].alias("is_weak")
            )

        return F.transform(templates, score_template)

    return _let(bigrams, score_all)


def _logits(model: LicenceModel, words: Column) -> Column:
    """Compute per-class logits: the intercepts plus the weights of distinct known n-grams."""
    weights = constant(model.weights, "map<string, array<double>>")
    first_words = sorted({ngram.split(" ")[0] for ngram in model.weights})

    def get_ngrams_at(word: Column, i: Column) -> Column:
        bigram = F.concat(word, F.lit(" "), F.get(words, i + 1))
        return F.when(word.isin(first_words), F.array(word, bigram))

    ngrams = F.flatten(F.array_compact(F.transform(words, get_ngrams_at)))
    known_ngrams = F.array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))
    )
    return F.aggregate(
        known_ngrams,
        constant(model.intercepts, "array<double>"),
        lambda acc, ngram: F.zip_with(
            acc, weights[ngram], lambda total, weight: total + weight
        ),
    )


def _sum_of_exponentials(logits: Column, offset: Column) -> Column:
    return F.aggregate(
        logits, F.lit(0.0), lambda total, logit: total + F.exp(logit - offset)
    )


def _generate_seed_examples(
    notices: Mapping[str, Sequence[str]],
    names: Mapping[str, Sequence[str]],
    hard_negatives: Sequence[str],
) -> Iterator[dict]:
    """Yield labelled examples, holding out every fourth grant and mention phrase for all names."""

    def make_seed(
        label: int, text: str, variants: int, is_holdout: bool = False
    ) -> dict:
        return {
            "label": label,
            "notice": text,
            "variants": variants,
            "aside": is_holdout,
        }

    unknown = hard_negatives, wording.UNLISTED_NAMES
    families = ((texts, names.get(family, ())) for family, texts in notices.items())
    for label, (texts, family_names) in enumerate([unknown, *families]):
        yield from (make_seed(label, text, _NOTICE_VARIANTS) for text in texts)
        for phrases, phrase_label in ((wording.GRANTS, label), (wording.MENTIONS, 0)):
            for (i, phrase), name in product(enumerate(phrases), family_names):
                yield make_seed(
                    phrase_label, phrase.format(name), _GRANT_VARIANTS, i % 4 == 3
                )


def _sample_negative_paragraphs(
    documents: DataFrame, notices: Mapping[str, Sequence[str]], count: int
) -> DataFrame:
    """Hash-sample up to ``count`` paragraphs, one per document, dropping any similar to a notice."""

    def resembles_notice(paragraph_bigrams: Column) -> Column:
        def is_half_contained(bigrams: Column) -> Column:
            return 2 * F.size(F.array_intersect(bigrams, paragraph_bigrams)) >= F.size(
                bigrams
            )

        return F.exists(notice_bigrams_col, is_half_contained)

    notice_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in chain(*notices.values())
    )
    notice_bigrams = [[*map(" ".join, pairwise(words))] for words in notice_words]
    notice_bigrams_col = constant(notice_bigrams, "array<array<string>>")
    text_hash = F.xxhash64("text")
    texts = documents.select("text").filter(F.col("text").isNotNull())
    sample_fraction = min(1.0, 2 * count / max(documents.count(), 1))
    paragraph = _let(
        _split_paragraphs(),
        lambda paragraphs: paragraphs[F.pmod(text_hash, F.size(paragraphs))],
    )
    return (
        texts.filter(hashed_fraction("text") <= sample_fraction)
        .select(paragraph.alias("paragraph"))
        .distinct()
        .orderBy(F.xxhash64("paragraph"))
        .limit(count)
        .filter(~_let(_bigrams(_tokenize(F.col("paragraph"))), resembles_notice))
    )


def _build_training_examples(
    seeds: DataFrame, negatives: DataFrame, context_chars: int
) -> DataFrame:
    """Build labelled ``words`` and ``grams``; ``aside`` flags the rows held out for calibration.

    Each notice appears unchanged, with word dropout, and with corpus text appended.
    """
    negatives = materialize(negatives)
    num_buckets = F.lit(_CONTEXT_COUNT)
    contexts = negatives.groupBy(
        F.pmod(F.xxhash64("paragraph"), num_buckets).alias("slot")
    ).agg(
        F.left(F.min_by("paragraph", F.hash("paragraph")), F.lit(context_chars)).alias(
            "context"
        )
    )
    variant = F.col("variant")

    def should_keep_word(_: Column, i: Column) -> Column:
        return (variant % 3 == 0) | (
            hashed_fraction("notice", variant, i) > _WORD_DROPOUT_RATE
        )

    augmented_text = F.concat_ws(
        " ", F.filter(_tokenize(F.col("notice")), should_keep_word), "context"
    )
    notice_examples = (
        seeds.withColumn(
            "variant", F.explode(F.sequence(F.lit(0), F.col("variants") - 1))
        )
        .withColumn(
            "slot",
            F.when(
                variant % 2 == 1, F.pmod(F.xxhash64("notice", variant), num_buckets)
            ),
        )
        .join(F.broadcast(contexts), "slot", "left")
        .select("label", augmented_text.alias("paragraph"), "aside")
    )
    negative_examples = negatives.select(
        F.lit(0), "paragraph", F.pmod(F.hash("paragraph"), F.lit(4)) == 0
    )
    return (
        notice_examples.union(negative_examples)
        .repartition(1)
        .sortWithinPartitions("label", "paragraph", "aside")
        .select("label", "aside", _tokenize(F.col("paragraph")).alias("words"))
        .withColumn("grams", _ngrams(F.col("words")))
    )


def _calibrate(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Grid-search the temperature and unknown-class logit offset that minimize holdout log loss."""
    grid = [
        {"temperature": t, "shift": s}
        for t, s in product(_TEMPERATURES, _UNKNOWN_LOGIT_OFFSETS)
    ]
    adjusted_logits = F.transform(
        "logits",
        lambda logit, i: logit / F.col("temperature")
        + (i == 0).cast("int") * F.col("shift"),
    )
    loss = _let(
        adjusted_logits,
        lambda logits: F.log(_sum_of_exponentials(logits, logits[F.col("label")])),
    )
    temperature, shift, _ = (
        holdout.select("label", _logits(model, F.col("words")).alias("logits"))
        .select(
            "*",
            F.inline(
                constant(grid, "array<struct<temperature: double, shift: double>>")
            ),
        )
        .groupBy("temperature", "shift")
        .agg(F.avg(loss).alias("loss"))
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    intercepts = [value / temperature for value in model.intercepts]
    intercepts[0] += shift
    weights = {
        ngram: [w / temperature for w in coefs]
        for ngram, coefs in model.weights.items()
    }
    return model._replace(intercepts=intercepts, weights=weights)
