"""Tests for weight forecasting, clustering, keyword suggestion and topic modelling."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.jobs.citations import load_suggestion_rules, train_keyword_suggestion
from millrace.jobs.measurements import load_forecast, train_forecast
from millrace.operators.citations import records, suggestion, topics
from millrace.operators.clustering import with_clusters
from millrace.operators.measurements.models import WeightForecast
from millrace.plans import citations, measurements
from millrace.plans.measurements_sql import WEIGHT_SUCCESSIVE_CHANGES
from millrace.sources.tables import read_table
from tests.awkward import date_from_offset, timestamp_from_offset
from tests.support import collect_dict, make_df, collect_rows, query_rows

WEIGHTS_SCHEMA = (
    "measurement_id bigint, person_id bigint, measurement_date date, weight double"
)
PEOPLE_SCHEMA = "first_weight double, days_between bigint, last_weight double"


def first_and_last_weights(data_dir) -> list[tuple]:
    return query_rows(
        f"""
        SELECT person_id, first(weight ORDER BY measurement_date, measurement_id),
               max(measurement_date) - min(measurement_date) AS days,
               last(weight ORDER BY measurement_date, measurement_id)
        FROM ({WEIGHT_SUCCESSIVE_CHANGES}) WHERE weight <= 300 GROUP BY 1 HAVING days > 0
        """,
        data_dir,
    )


def assert_clusters_converged(points, labels, centroids, cluster_count):
    centroid_by_label = dict(zip(labels, centroids))
    assert sorted(centroid_by_label) == list(
        range(min(cluster_count, len(set(points))))
    )
    assert [centroid_by_label[label] for label in labels] == centroids
    for label, centroid in centroid_by_label.items():
        members = np.array(
            [
                point
                for point, point_label in zip(points, labels)
                if point_label == label
            ]
        )
        assert np.linalg.norm(members.mean(axis=0) - centroid) <= 0.1
        distances = np.linalg.norm(
            members[:, None] - list(centroid_by_label.values()), axis=2
        )
        assert (
            np.linalg.norm(members - centroid, axis=1) <= distances.min(axis=1) + 1e-9
        ).all()


def test_forecast_matches_least_squares_fit(spark, data_dir):
    people = first_and_last_weights(data_dir)
    result = collect_rows(measurements.weight_forecast(spark, data_dir))
    assert [row[:5] for row in result] == [
        (p, p % 5 == 0, *rest) for p, *rest in people
    ]
    if people:
        design_matrix = np.array(
            [(1, first, days, first * days) for _, first, days, _ in people]
        )
        train_mask = np.array([row[0] % 5 != 0 for row in people])
        coefficients = np.linalg.lstsq(
            design_matrix[train_mask], np.array(people)[train_mask, 3]
        )[0]
        assert [row[5] for row in result] == pytest.approx(
            design_matrix @ coefficients, rel=1e-9
        )


@pytest.mark.parametrize(
    "people",
    [
        [(60.0, 10, 61.0), (70.0, 30, 69.0), (80.0, 20, 85.0)],
        [(60.1 + n, 30, 61.0 + n * n) for n in range(9)],
        [(60.1 + n / 10, 30 + n, 61.0 + n % 3) for n in range(9)],
        [(60.3, 10, 61.0), (70.1, 30, 69.0), (80.7, 20, 85.0)] * 4,
    ],
    ids=["too few", "constant days", "days follow weight", "three different people"],
)
def test_forecast_is_null_without_unique_solution(spark, people):
    people_df = make_df(spark, PEOPLE_SCHEMA, people).repartition(3)
    predictions_df = WeightForecast.fit(people_df).predict(people_df)
    assert set(collect_rows(predictions_df, "predicted_weight")) == {(None,)}


def test_saved_forecast_excludes_holdout_from_training(spark, tmp_path):
    weights = []
    for person_id in range(1, 21):
        first_weight = 50.0 + person_id
        days = 10 + person_id * person_id % 17
        residual = 30 if person_id % 5 == 0 else 0
        weights += [(2 * person_id, person_id, date_from_offset(0), first_weight)]
        weights += [
            (
                2 * person_id + 1,
                person_id,
                date_from_offset(days),
                2 + first_weight + 0.1 * days + residual,
            )
        ]
    train_forecast(make_df(spark, WEIGHTS_SCHEMA, weights), str(tmp_path))

    scored_df = load_forecast(spark, str(tmp_path)).predict(
        make_df(spark, PEOPLE_SCHEMA, [(100.0, 50, 0.0)])
    )
    assert scored_df.first().predicted_weight == pytest.approx(107)
    assert json.loads((tmp_path / "evaluation.json").read_text()) == pytest.approx(
        {"held_out_count": 4, "mean_absolute_error": 30, "root_mean_squared_error": 30}
    )


def test_trajectory_clusters(spark, data_dir):
    result = collect_rows(measurements.weight_trajectory_clusters(spark, data_dir))
    people = first_and_last_weights(data_dir)
    assert [row[:3] for row in result] == [
        (p, first, last - first) for p, first, _, last in people
    ]
    points = [row[1:3] for row in result]
    centroids = [row[4:] for row in result]
    assert_clusters_converged(points, [row[3] for row in result], centroids, 4)


@pytest.mark.parametrize(
    "points",
    [
        [(70.1, 0.3)] * 7,
        [(70.1, 0.3)] * 500 + [(70.1, 0.31), (299.0, -200.0)],
        [(70 + n / 1000, 0.0) for n in range(5)],
        [(float(n % 13), float(n * n % 29)) for n in range(300)],
    ],
    ids=["one point", "three points", "all in one cell", "no structure"],
)
def test_clusters_are_never_empty(spark, points):
    result = collect_rows(
        with_clusters(make_df(spark, "x double, y double", points), ["x", "y"], 4)
    )
    assert [row[:2] for row in result] == sorted(points)
    labels = [row[2] for row in result]
    centroids = [row[3] for row in result]
    assert_clusters_converged(sorted(points), labels, centroids, 4)


def keyword_examples(spark, data_dir) -> tuple[list[str], dict]:
    """Return candidates by descending frequency and the keywords of each record to score."""
    records_df = records.split_records(read_table(spark, data_dir, "citation_fetches"))
    raw_keywords = collect_dict(
        records.get_latest_records(records_df, records.keywords()), "pmid", "keywords"
    )
    keywords = {
        pmid: {word.lower() for word in words if word}
        for pmid, words in raw_keywords.items()
    }
    unseen = {
        pmid: labels
        for pmid, labels in keywords.items()
        if not labels or pmid[-1] in "05"
    }
    train_counts = Counter(
        word
        for pmid, labels in keywords.items()
        if pmid not in unseen
        for word in labels
    )
    return (
        sorted(train_counts, key=lambda word: (-train_counts[word], word))[:50],
        unseen,
    )


def test_suggests_candidate_for_every_unseen_publication(spark, data_dir):
    candidates, unseen = keyword_examples(spark, data_dir)
    result = collect_rows(citations.citation_keyword_suggestion(spark, data_dir))
    assert [row[0] for row in result] == sorted(unseen)
    for pmid, held_out, prediction, is_correct in result:
        assert prediction in candidates
        assert held_out == bool(unseen[pmid])
        assert is_correct == (prediction in unseen[pmid] if held_out else None)


def test_suggestions_outperform_most_frequent_keyword_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    candidates, unseen = keyword_examples(spark, data_dir)
    correct_count = (
        citations.citation_keyword_suggestion(spark, data_dir)
        .filter("is_correct")
        .count()
    )
    assert correct_count > 1.5 * sum(
        candidates[0] in labels for labels in unseen.values()
    )


def test_saved_suggestions_ignore_held_out_keywords(spark, tmp_path):
    def make_record(pmid):
        animal = ("cat", "dog")[pmid % 2]
        keyword = "held-out secret" if pmid % 5 == 0 else f"{animal}s"
        return f"PMID- {pmid}\nTI  - About the {animal}.\nOT  - {keyword}\n"

    text = "\n".join(map(make_record, range(100)))
    fetches_df = make_df(
        spark, "citation_fetches", [(1, timestamp_from_offset(0), text)]
    )
    scored_df = train_keyword_suggestion(fetches_df, str(tmp_path))
    assert set(collect_rows(scored_df, "suggestion", "is_correct")) == {
        ("cats", False),
        ("dogs", False),
    }
    evaluation = json.loads((tmp_path / "evaluation.json").read_text())
    assert evaluation == {"held_out_count": 20, "correct_share": 0}

    texts_df = make_df(
        spark, "id int, text string", [(1, "My DOG!"), (2, "unknown"), (3, None)]
    )
    suggestions_df = suggestion.suggest_keywords(
        texts_df, load_suggestion_rules(spark, str(tmp_path))
    )
    assert collect_rows(suggestions_df) == [(1, "dogs"), (2, "cats"), (3, "cats")]


def test_no_suggestion_without_training_records(spark, tmp_path):
    fetches_df = make_df(
        spark,
        "citation_fetches",
        [(1, timestamp_from_offset(0), "PMID- 5\nOT  - a\n\nPMID- 6")],
    )
    scored_df = train_keyword_suggestion(fetches_df, str(tmp_path))
    assert collect_rows(scored_df) == [
        ("5", True, None, False),
        ("6", False, None, None),
    ]


def test_every_publication_has_complete_topic_distribution(spark, data_dir):
    distributions = defaultdict(list)
    for row in citations.citation_topics(spark, data_dir).collect():
        distributions[row.pmid].append(row.share)
    records_df = records.split_records(read_table(spark, data_dir, "citation_fetches"))
    assert len(distributions) == records.get_latest_records(records_df).count()
    assert all(
        len(weights) == 8 and sum(weights) == pytest.approx(1)
        for weights in distributions.values()
    )


def test_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    topic_names = ["sea", "farm", "sky"]
    publications = [
        (f"{topic} {n}", ["the", *(f"{topic}{rng.randrange(40)}" for _ in range(15))])
        for n in range(150)
        for topic in topic_names
    ]
    df = make_df(
        spark, "pmid string, terms array<string>", [*publications, ("blank 0", [])]
    )
    result = topics.discover_topics(df, topic_count=3).collect()
    dominant_topics = [row for row in result if row.share > 0.8]
    assert len(dominant_topics) == len(publications)
    for row in dominant_topics:
        assert all(
            word.startswith(row.pmid.split()[0]) for word in row.leading_words.split()
        )


def test_recovers_rare_term_topic_among_many_frequent_terms(spark):
    rng = random.Random(0)
    common_terms = [f"common{n}" for n in range(10_500)] * 12
    rng.shuffle(common_terms)
    publications = [(f"common {n}", common_terms[n::100]) for n in range(100)]
    publications += [
        (f"rare {n}", [f"rare{(n + k) % 40}" for k in range(10)]) for n in range(40)
    ]
    df = make_df(spark, "pmid string, terms array<string>", publications)
    result = (
        topics.discover_topics(df, topic_count=4).filter("pmid LIKE 'rare%'").collect()
    )
    assert max(row.share for row in result) > 0.8
    assert sum(row.share > 0.5 for row in result) > 30


def test_max_document_frequency_filter_is_optional(spark):
    df = make_df(
        spark, "pmid string, terms array<string>", [(n, ["the", n]) for n in "abc"]
    )
    for max_doc_freq, expected in [(None, {"the", *"abc"}), (0.5, set("abc"))]:
        result_df = topics.discover_topics(
            df, 2, passes=1, max_publication_share=max_doc_freq
        )
        assert set(result_df.first().leading_words.split()) == expected


def test_learn_rules_retains_all_predictive_rules(spark):
    long_text = " ".join(f"cue{n}" for n in range(3000))
    training_rows = (
        [("plain", ["common"])] * 40
        + [(long_text, ["wordy"])] * 30
        + [("seldom", ["rare"])] * 8
    )
    rules_df = suggestion.learn_rules(
        make_df(spark, "text string, keywords array<string>", training_rows)
    )
    assert rules_df.count() > 5000
    texts_df = make_df(spark, "id int, text string", [(1, "seldom")])
    assert collect_rows(suggestion.suggest_keywords(texts_df, rules_df)) == [
        (1, "rare")
    ]
