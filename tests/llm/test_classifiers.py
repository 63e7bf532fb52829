"""Test the language and quality classifiers on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.functions.values import hashed_fraction
from millrace.llm import language, quality_network, queries
from millrace.llm.language import train_language_model, with_language
from millrace.llm.quality_network import train_quality_network, with_quality_score
from millrace.llm.training import SampleLimits, labelled_sample, softmax
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    make_labelled_corpus,
    junk,
    generate_text,
)
from tests.support import collect_dict, make_df, collect_rows, write_file

LANGUAGES = list(SYLLABLES)


def make_multilingual_rows(count: int) -> list[tuple]:
    return [
        (n, generate_text(n, 60, LANGUAGES[n % 3]), LANGUAGES[n % 3], None)
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "ca mi", "south", None),
        (900, None, "east", None),
        (901, "sk", None, None),
    ]
    return train_language_model(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            make_multilingual_rows(90) + edge_cases + [(902, "7", "x", None)],
        )
    )


@pytest.fixture(scope="module")
def network(spark):
    return train_quality_network(*make_labelled_corpus(spark), steps=300)


def test_sample_respects_limits_and_supports_class_balancing(spark):
    documents = make_documents(spark, [f"text {n:05}" for n in range(2000)])
    labels = documents.select("doc_id", (F.col("doc_id") < 40).alias("label"))
    balanced = labelled_sample(documents, labels, SampleLimits(rows=60), balanced=True)
    assert (
        len(balanced) == 60
        and min(Counter(balanced["label"].to_pylist()).values()) > 20
    )
    limits = SampleLimits(rows=60, text_bytes=255)
    assert len(labelled_sample(documents, labels, limits)) == 25
    repartitioned_sample = labelled_sample(documents.repartition(5), labels, limits)
    assert repartitioned_sample == labelled_sample(documents, labels, limits)


def test_oversized_texts_sampled_first_do_not_exhaust_byte_budget(spark):
    rows = make_multilingual_rows(90)
    first_sampled = (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .orderBy(hashed_fraction("doc_id"))
        .limit(2)
    )
    for (n,) in collect_rows(first_sampled, "doc_id"):
        rows[n] = (
            n,
            f"{rows[n][1]} " * (2_200_000 // len(rows[n][1].encode())),
            *rows[n][2:],
        )
    documents = make_df(
        spark, DOCUMENTS_SCHEMA, [*rows, (90, "ελληνικά " * 20_000, "long only", None)]
    )
    labels = documents.selectExpr("doc_id", "lang AS label")
    assert (
        len(labelled_sample(documents, labels, SampleLimits(text_bytes=4 << 20), True))
        == 90
    )
    unseen = make_documents(
        spark, [generate_text(1000 + n, 40, LANGUAGES[n % 3]) for n in range(30)]
    )
    trained_model = train_language_model(documents)
    predicted = collect_dict(
        with_language(unseen, trained_model), "doc_id", "lang_pred"
    )
    assert list(predicted.values()) == LANGUAGES * 10


def test_language_scores_match_reference_mean_pooling_and_softmax(spark, model):
    texts = [
        generate_text(5, 3, "east"),
        "Sk ca\tКО",
        "ca ca ca og",
        *EDGE_CASE_TEXTS[5:7],
    ]
    predicted = with_language(make_documents(spark, texts), model)
    actual = collect_rows(predicted, "doc_id", "lang_pred", "score")
    for text, (_, lang, score) in zip(texts, actual, strict=True):
        lowered = text.replace("İ", "i").lower().encode()
        words = [b" " + word + b" " for word in lowered.split()]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in (2, 3, 4)
            for i in range(len(w) - n + 1)
        ]
        buckets = [int.from_bytes(ngram) * 2654435761 % 2**32 >> 14 for ngram in ngrams]
        logits = model.embeddings[buckets].astype(float).mean(axis=0) @ model.output
        assert lang == model.languages[logits.argmax()]
        assert score == pytest.approx(1 / np.exp(logits - logits.max()).sum(), rel=1e-3)


def test_language_ties_break_alphabetically(spark, model):
    zero_model = model._replace(embeddings=np.zeros_like(model.embeddings))
    tied = with_language(make_documents(spark, ["ca mi"]), zero_model).first()
    assert (tied.lang_pred, tied.score, tied.accepted) == (
        "east",
        pytest.approx(1 / 3),
        False,
    )


def test_quality_scores_match_reference_forward_pass(network):
    width = network.filters.shape[1] // network.embeddings.shape[1]
    size = quality_network.CHUNK_BYTES
    stride = quality_network.CHUNK_STRIDE
    texts = [
        "",
        "é",
        generate_text(7, 20),
        generate_text(8, 60) + junk(9, 30),
        junk(10, 50),
    ]
    for text, score in zip(
        texts, quality_network.score_texts(network, pa.array(texts))
    ):
        data = [*text.encode()] + [len(network.embeddings) - 1] * (
            size - len(text.encode())
        )
        chunk_logits = []
        for start in [*range(0, len(data) - size, stride), len(data) - size]:
            windows = (
                data[i : i + width] for i in range(start, start + size - width + 1)
            )
            pooled = np.max(
                [network.filters @ network.embeddings[w].ravel() for w in windows], 0
            )
            chunk_logits.append(
                np.tanh(pooled @ network.hidden + network.hidden_bias) @ network.output
            )
        logit = np.mean(chunk_logits) + network.output_bias[0]
        assert score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-3)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    targets = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert language.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_language_prediction_uses_all_words_of_unseen_texts(spark, model):
    texts = [generate_text(1000 + n, 25, lang) for n, lang in enumerate(LANGUAGES)]
    texts.append(
        generate_text(1, 5000, "north") + " " + generate_text(2, 200_000, "south")
    )
    result = with_language(make_documents(spark, texts), model).filter("accepted")
    assert collect_dict(result, "doc_id", "lang_pred") == dict(
        enumerate([*LANGUAGES, "south"])
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [*EDGE_CASE_TEXTS, "ελληνικά γράμματα εδώ"]
    documents = make_documents(spark, texts).withColumn("score", F.lit("clash"))
    predicted = with_language(documents.union(documents), model)
    result = collect_rows(predicted, "doc_id", "lang_pred", "score", "accepted")
    assert result[::2] == result[1::2]
    undetermined = [row for row in result[::2] if row[1] == "und"]
    assert undetermined == [(n, "und", 0, False) for n in (0, 1, 2, 4)]
    assert all(0 <= row[2] <= 1 for row in result)
    assert result[-1][1] in LANGUAGES and not result[-1][3]


@pytest.mark.parametrize(
    ("count", "expected"), [(0, ("und", 0, True)), (1, ("north", 1, True))]
)
def test_training_with_zero_or_one_language(spark, count, expected):
    trained_model = train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, make_multilingual_rows(count))
    )
    result = with_language(make_documents(spark, ["words"]), trained_model)
    assert collect_rows(result, "lang_pred", "score", "accepted") == [expected]
    assert with_language(make_documents(spark, []), trained_model).collect() == []


def test_language_accuracy_and_calibration_on_held_out_sample(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents = queries.read_corpus_table(spark, data_dir, "documents")
    held_out = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    accuracy, confidence = held_out.agg(
        F.avg(F.expr("int(lang = lang_pred)")), F.avg("score")
    ).first()
    assert accuracy > 0.98 and abs(accuracy - confidence) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {
        n
        for (n,) in collect_rows(
            spark.range(40).toDF("doc_id").filter(queries.is_held_out())
        )
    }
    results = []
    for held_out_label in (0, 1):
        rows = [
            (*row[:2], str(held_out_label), None) if row[0] in held_out else row
            for row in make_multilingual_rows(40)
        ]
        labels = [(n, held_out_label if n in held_out else n % 2) for n in range(40)]
        write_file(
            tmp_path / f"{held_out_label}/documents.parquet", DOCUMENTS_SCHEMA, rows
        )
        write_file(
            tmp_path / f"{held_out_label}/labels.parquet",
            "doc_id long, quality int",
            labels,
        )
        classifier_queries = queries.document_languages, queries.quality_scores
        results.append(
            [
                collect_rows(query(spark, f"{tmp_path}/{held_out_label}"))
                for query in classifier_queries
            ]
        )
    assert held_out and results[0] == results[1]


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_sliding_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks, offsets = quality_network.split_into_chunks(
        pa.array([b"before", text, b"after"])
    )
    text_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + 8] in chunk for chunk in text_chunks) for i in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = quality_network.fit_network(
        pa.array([], pa.string()), np.array([]), 0, 0
    )
    network = quality_network.QualityNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in untrained)
    )
    texts = pa.array([rng.bytes(200), rng.bytes(200)])
    targets = np.array([True, False])
    gradients = quality_network.compute_gradients(
        network, quality_network.split_into_chunks(texts)[0], targets
    )

    def compute_loss() -> float:
        scores = quality_network.score_texts(network, texts)
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    for param, gradient in zip(network, gradients):
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-7, param.shape)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )


def test_quality_score_uses_full_text_of_unseen_documents(spark, network):
    texts = [
        generate_text(1001),
        junk(1002),
        junk(1003),
        junk(1004),
        generate_text(1, 2000) + junk(3, 200_000),
    ]
    scores = collect_dict(
        with_quality_score(make_documents(spark, texts), network), "doc_id", "score"
    )
    assert [round(score) for score in scores.values()] == [1, 0, 0, 0, 0]


def test_scores_edge_case_and_duplicate_texts(spark, network):
    documents = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "score", F.lit("clash")
    )
    scored = with_quality_score(documents.union(documents), network)
    scores = [score for _, score in collect_rows(scored, "doc_id", "score")]
    assert scores[::2] == scores[1::2] and scores[0] == pytest.approx(scores[2])
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )


def test_quality_scores_default_to_half_without_labels(spark):
    documents, labels = make_labelled_corpus(spark, 4)
    untrained = train_quality_network(documents, labels.limit(0))
    assert set(collect_rows(with_quality_score(documents, untrained), "score")) == {
        (0.5,)
    }
    assert with_quality_score(make_documents(spark, []), untrained).collect() == []


def test_quality_accuracy_on_held_out_sample(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(held_out.groupBy("quality").avg("predicted").collect())
    assert positive_rates[0] < 0.2 and positive_rates[1] > 0.95
