"""Test the persisted search index against a brute-force search. All citations are synthetic."""

import random
from unittest.mock import patch

import pytest

from millrace.jobs import citation_index
from millrace.jobs.citation_index import CitationIndex
from millrace.operators.citations import trigrams
from millrace.sources.statistics import collect_scan_metrics
from tests.awkward import timestamp_from_offset
from tests.support import (
    Stopped,
    collect_dict,
    make_df,
    collect_rows,
    count_shuffled_rows,
)


def make_fetches_df(spark, records: list[tuple]):
    def format_medline(record: tuple) -> str:
        fields = zip(("PMID", "DP  ", "TI  ", "AB  "), record)
        return "".join(
            f"{tag}- {value}\n" for tag, value in fields if value is not None
        )

    rows = [
        (i, timestamp_from_offset(i), format_medline(record))
        for i, record in enumerate(records)
    ]
    return make_df(spark, "citation_fetches", rows)


@pytest.mark.usefixtures("as_if_large")
def test_search_matches_brute_force_for_any_phrase_length_across_sessions(
    spark, tmp_path
):
    rng = random.Random(0)

    def make_text(max_length: int) -> str:
        return "".join(rng.choices("aAbÉé%_.\\😀", k=rng.randint(1, max_length)))

    records = [
        (rng.randrange(250), rng.choice([2024, 2025, 2025, None]))
        + tuple(
            rng.choice([None, make_text(3), make_text(30), make_text(30)])
            for _ in range(2)
        )
        for _ in range(400)
    ]
    phrases = [make_text(5) for _ in range(150)] + [
        record[3] for record in records[-40:]
    ]
    phrases += ["", "zz", "zzz"]
    CitationIndex.build(
        make_fetches_df(spark, [*records, (None, 2025, "a", "a")]), str(tmp_path)
    )
    result = CitationIndex(spark, str(tmp_path)).search(phrases, 2025)

    latest = {str(pmid): fields for pmid, *fields in records}
    search_terms = {phrase.lower() for phrase in phrases if phrase}
    hits = sorted(
        (phrase, pmid, *matches)
        for phrase in search_terms
        for pmid, (year, *texts) in latest.items()
        if year == 2025
        and any(matches := [phrase in (text or "").lower() for text in texts])
    )
    assert collect_rows(result.hits) == hits
    counts = sorted(
        (phrase, sum(hit[0] == phrase for hit in hits)) for phrase in search_terms
    )
    assert collect_rows(result.counts, "phrase", "hit_count") == counts
    new_session_result = CitationIndex(spark.newSession(), str(tmp_path)).search(
        "B", 2025
    )
    assert collect_rows(new_session_result.hits) == [
        hit for hit in hits if hit[0] == "b"
    ]


def test_rare_phrase_scans_small_fraction_of_postings_and_records(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    letters = "abcdefghijklmn "
    records = [
        (n, 2025, "t", "".join(rng.choices(letters, k=600))) for n in range(4000)
    ]
    records[1234] = (1234, 2025, "A Rare Quartz", "abc")
    index = CitationIndex.build(make_fetches_df(spark, records), str(tmp_path))
    scan_fractions = []
    original_narrowed = citation_index._narrowed

    def spy_narrowed(df, *args):
        scan = original_narrowed(df, *args)
        scan_fractions.append(collect_scan_metrics(scan).rows_examined / df.count())
        return scan

    monkeypatch.setattr(citation_index, "_narrowed", spy_narrowed)
    result = index.search(["rare quartz"], 2025)
    assert collect_rows(result.counts) == [("rare quartz", 1, 1)]
    assert len(scan_fractions) == 2 and max(scan_fractions) < 0.1
    assert all(
        tmp_path.name in path or "temporary" in path
        for path in result.hits.inputFiles()
    )


def test_search_data_movement_scales_linearly_with_records_and_phrases(spark, tmp_path):
    rng = random.Random(3)

    def make_texts(count: int, length: int) -> list[str]:
        return ["".join(rng.choices("abcdef", k=length)) for _ in range(count)]

    def count_rows_moved(count: int) -> int:
        records = [
            (n, 2025, title, None) for n, title in enumerate(make_texts(count, 150))
        ]
        index = CitationIndex.build(
            make_fetches_df(spark, records), str(tmp_path / str(count))
        )
        with patch.object(
            citation_index, "measured", wraps=citation_index.measured
        ) as spy:
            hits = index.search(make_texts(count, 7), 2025).hits
        materialized = [call.args[0] for call in spy.call_args_list]
        return count_shuffled_rows(hits) + sum(
            count_shuffled_rows(df) + df.count() for df in materialized
        )

    assert count_rows_moved(2000) < 4.2 * count_rows_moved(500)


def test_each_phrase_batch_is_matched_against_each_record_block_once(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    titles = ["".join(rng.choices("abcé", k=rng.randint(1, 12))) for _ in range(700)]
    phrases = {"".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(120)}
    records = [(n, 2025, title, None) for n, title in enumerate(titles)]
    index = CitationIndex.build(make_fetches_df(spark, records), str(tmp_path))
    counts = collect_rows(index.search(phrases, 2025).counts)

    monkeypatch.setattr(trigrams, "BLOCK_SEGMENTS", 3)
    monkeypatch.setattr(trigrams, "BATCH_GRAMS", 100)
    monkeypatch.setattr(trigrams, "_PHRASES_PER_STEP", 7)
    result = index.search(phrases, 2025)
    hits = [
        (phrase, str(n))
        for phrase in phrases
        for n, title in enumerate(titles)
        if phrase in title
    ]
    assert collect_rows(result.hits, "phrase", "pmid") == sorted(hits)
    assert collect_rows(result.counts) == counts


def test_opening_incomplete_index_raises(spark, tmp_path):
    (tmp_path / "records").mkdir()
    with pytest.raises(FileNotFoundError):
        CitationIndex(spark, str(tmp_path))


@pytest.mark.usefixtures("as_if_large")
def test_search_matches_brute_force_after_late_and_replayed_fetches(spark, tmp_path):
    rng = random.Random(2)
    records = [
        (rng.randrange(150), rng.choice([2024, 2025, 2025, None]), title, None)
        for title in ("".join(rng.choices("abc", k=8)) for _ in range(400))
    ]
    phrases = ["a", "bc", "abc", "ccab", "abcab"]
    latest = {str(pmid): (year, title) for pmid, year, title, _ in records}
    hits = sorted(
        (phrase, pmid)
        for phrase in phrases
        for pmid, (year, title) in latest.items()
        if year == 2025 and phrase in title
    )
    fetches = make_fetches_df(spark, records)
    index = CitationIndex.build(fetches.filter("fetch_id % 3 = 0"), str(tmp_path))
    index.refresh(fetches.filter("fetch_id % 3 = 1"))
    index.refresh(fetches.filter("fetch_id % 3 != 1"))
    reopened_index = CitationIndex(spark, str(tmp_path))
    assert (
        collect_rows(reopened_index.search(phrases, 2025).hits, "phrase", "pmid")
        == hits
    )

    index.compact()
    assert (
        index._read("records").count()
        == len(latest)
        < reopened_index._read("records").count()
    )
    assert collect_rows(index.search(phrases, 2025).hits, "phrase", "pmid") == hits


def test_refresh_is_atomic_and_writes_only_newer_records(spark, tmp_path):
    titles = [
        (1, "late"),
        (1, "first"),
        (2, "draft"),
        (2, "final"),
        (3, "fresh"),
        (None, "lost"),
    ]
    fetches = make_fetches_df(
        spark, [(pmid, 2025, title, None) for pmid, title in titles]
    )
    index = CitationIndex.build(fetches.filter("fetch_id IN (1, 2)"), str(tmp_path))
    incoming_df = fetches.filter("fetch_id NOT IN (1, 2)")

    def read_stored_titles() -> list[str]:
        records_df = CitationIndex(spark, str(tmp_path))._read("records")
        return [title for (title,) in collect_rows(records_df, "title")]

    with patch.object(citation_index, "_publish", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        index.refresh(incoming_df)
    assert read_stored_titles() == ["draft", "first"]
    outcomes = collect_dict(index.refresh(incoming_df), "pmid", "outcome")
    assert outcomes == {"1": "kept", "2": "replaced", "3": "added"}
    assert collect_dict(index.refresh(incoming_df), "pmid", "outcome") == dict.fromkeys(
        outcomes, "kept"
    )
    assert read_stored_titles() == ["draft", "final", "first", "fresh"]
    with pytest.raises(FileExistsError):
        CitationIndex.build(fetches, str(tmp_path))
