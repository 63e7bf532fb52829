"""Test the corpus CLI commands. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm.cli import main
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.support import write_file


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args: str, **options) -> list[dict]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags, f"--output={tmp_path / args[0]}"])
        return pq.read_table(tmp_path / args[0]).to_pylist()

    return run_command


@pytest.fixture
def documents(tmp_path):
    """Write six 40-word documents and return the path. The last is a near-duplicate of the first."""
    texts = [*(generate_text(n, 40) for n in range(5)), generate_text(0, 40) + "!"]
    rows = [(n, text, "north", "aaabbc"[n]) for n, text in enumerate(texts)]
    write_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    return tmp_path / "documents.parquet"


def test_report_has_one_row_per_document(run, documents):
    report = run("report", "languages", data=documents.parent)
    assert [row["lang_pred"] for row in report] == ["north"] * 6


def test_deduplicate_removes_near_duplicates(run, documents):
    deduplicated = run("deduplicate", documents=documents)
    assert sorted(row["doc_id"] for row in deduplicated) == [0, 1, 2, 3, 4]


def test_cut_repeats_removes_repeated_passages(run, documents):
    deduplicated = run("cut-repeats", documents=documents, window_words=30)
    texts = {row["doc_id"]: row["text"] for row in deduplicated}
    assert (texts[0], texts[5]) == (
        generate_text(0, 40),
        generate_text(0, 40).split()[-1] + "!",
    )


def test_group_spellings_respects_min_length_and_min_count(run, tmp_path):
    write_file(
        tmp_path / "in", "doc_id long, text string", [(1, "Mill mill mil a race")]
    )
    words = run("group-spellings", documents=tmp_path / "in", min_length=3, min_count=1)
    roots = {row["word"]: row["root"] for row in words}
    assert roots == {"mill": "mill", "mil": "mill", "race": "race"}


def test_mine_negatives_respects_anchor_filter_and_score_bounds(run, tmp_path):
    norms = [1.0, 1.0, 0.9, 0.4, 0.3, 0.1]
    rows = [(n, [norm], "ab"[n > 1], n == 0) for n, norm in enumerate(norms)]
    schema = "vec_id long, embedding array<double>, label string, is_query boolean"
    write_file(tmp_path / "in", schema, rows)
    score_bounds = {"least_percent": 25, "most_percent": 50}
    triplets = run(
        "mine-negatives", embeddings=tmp_path / "in", anchors="is_query", **score_bounds
    )
    actual = sorted(
        (row["anchor_id"], row["rank"], row["negative_id"]) for row in triplets
    )
    assert actual == [(0, 1, 3), (0, 2, 4)]


def test_mix_samples_named_sources_by_weight(run, documents):
    mixed = run("mix", "--weight=a=1", "--weight=b=2", documents=documents)
    assert Counter(row["source"] for row in mixed) == {"a": 2, "b": 4}


def test_count_tokens_recovers_document_boundaries_from_packed_sequences(
    run, documents, tmp_path
):
    sequences = run("pack", documents=documents, end_id=50256, length=64)
    assert {len(row["ids"]) for row in sequences} == {4 * 64}
    sequences.sort(key=lambda row: row["sequence_id"])
    shard = b"".join(row["ids"][: 4 * row["n_tokens"]] for row in sequences)
    (tmp_path / "shard.bin").write_bytes(shard)
    index = run(
        "count-tokens", files=tmp_path / "shard.bin", separator_id=50256, id_bytes=4
    )
    ends = sorted(row["start"] + row["n_tokens"] for row in index)
    assert (
        len(ends) == 6
        and ends == np.flatnonzero(np.frombuffer(shard, "<u4") == 50256).tolist()
    )


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["mix"], "SOURCE=NUMBER"),
        (["mix", "--weight=a"], "SOURCE=NUMBER"),
        (["mix", "--weight=a=nan"], "SOURCE=NUMBER"),
        (["mix", "--weight=a=1", "--weight=z=1"], "source 'z'"),
        (["deduplicate", "--similarity-percent=0"], "1 to 100"),
    ],
)
def test_invalid_options_exit_without_writing_output(
    run, documents, tmp_path, words, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        run(*words, documents=documents)
    assert not (tmp_path / words[0]).exists()
