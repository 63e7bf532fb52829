"""Tests for the command-line interface."""

import json

import pytest

from millrace.cli import main
from tests.support import add_rows, collect_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags])
        return capsys.readouterr().out

    return run_command


def test_list_queries_prints_query_names(run):
    assert "weight_change_from_baseline" in run("list-queries")


def test_query_accepts_typed_parameters(spark, run, awkward_dir, tmp_path):
    args = ["query", "orders_customer_range_summary", "--param=customer_id=7"]
    run(*args, param="first_day=2024-02-29", data=awkward_dir, output=tmp_path / "out")
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [(7, 2, 1)]


def test_invalid_arguments_exit_with_error_message(run, awkward_dir):
    with pytest.raises(SystemExit, match="no query"):
        run("query", "nothing", data=awkward_dir)
    with pytest.raises(SystemExit, match="no parameter"):
        run("query", "top_words", param="colour=red", data=awkward_dir)
    with pytest.raises(SystemExit, match="either"):
        run("keywords-to-sql", output="unused")


def test_keywords_to_sql_converts_directory(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "b.json").write_text('[{"PMID": 2}]')
    (tmp_path / "in" / "a.json").write_text('[\n {"PMID": "9", "OT": "x"}\n]')
    run("keywords-to-sql", files=tmp_path / "in", output=tmp_path / "out")
    [script] = (tmp_path / "out" / "sql").glob("part-*")
    assert script.read_text().splitlines()[1:] == [
        """('9', CAST('["x"]' AS JSON)),""",
        """('2', CAST('[]' AS JSON));""",
    ]


def test_documents_round_trip_after_key_rotation(run, tmp_path):
    old_paths = {"keys": tmp_path / "keys", "documents": tmp_path / "documents"}
    new_paths = {"keys": tmp_path / "keys2", "documents": tmp_path / "documents2"}
    data_dir = add_rows(tmp_path / "input", doc_inbox=[(1, "a", "[1]")])
    assert "added" in run(
        "add-documents", data=data_dir, report=tmp_path / "report", **old_paths
    )
    run(
        "rotate-keys",
        new_keys=new_paths["keys"],
        new_documents=new_paths["documents"],
        **old_paths,
    )
    (tmp_path / "ids.txt").write_text("a\n")
    run("get-documents", ids=tmp_path / "ids.txt", output=tmp_path / "out", **new_paths)
    fetched = "".join(path.read_text() for path in (tmp_path / "out").glob("part-*"))
    assert json.loads(fetched) == {"doc_id": "a", "outcome": "ok", "content": "[1]"}


def test_load_and_merge_orders(run, awkward_dir, tmp_path):
    assert "row 2" in run(
        "load-orders", database="shop", location=tmp_path / "shop", count=3
    )
    table_paths = {"orders": tmp_path / "orders", "refusals": tmp_path / "refusals"}
    assert "updated" in run("merge-orders", data=awkward_dir, **table_paths)


@pytest.mark.parametrize(
    ("command", "locations", "written"),
    [
        ("refresh-mart", ["mart"], "mart/data"),
        ("train-forecast", ["output"], "output/model.json"),
        ("insert-orders", ["orders", "refusals"], "refusals/data"),
        ("parse-citations", ["output"], "output/_SUCCESS"),
        ("export-citations", ["output"], "output/keywords/_SUCCESS"),
        ("merge-citations", ["location"], "location/citations/data"),
        ("import-vault", ["keys", "documents"], "documents/versions"),
        ("classify-maps", ["output"], "output/verdicts/_SUCCESS"),
    ],
)
def test_job_writes_to_configured_location(
    run, awkward_dir, tmp_path, command, locations, written
):
    run(command, data=awkward_dir, **{name: tmp_path / name for name in locations})
    assert (tmp_path / written).exists()


def test_find_orders_reports_scan_metrics_and_validates_filters(
    run, awkward_dir, tmp_path
):
    run("cluster-orders", data=awkward_dir, location=tmp_path)
    stdout = run("find-orders", location=tmp_path, customer_id=7, last_day="2024-02-29")
    assert "rows_examined" in stdout and "rows_returned=2" in stdout
    with pytest.raises(SystemExit, match="one of"):
        run("find-orders", location=tmp_path, customer_id=7, status="")


def test_build_refresh_and_search_citation_index(spark, run, tmp_path):
    (tmp_path / "responses.txt").write_text(
        "PMID- 5\nDP  - 2020\nTI  - A Made-Up Title"
    )
    (tmp_path / "phrases.txt").write_text("made-up\nabsent\n")
    run("index-citations", files=tmp_path / "responses.txt", index=tmp_path / "index")
    stdout = run(
        "refresh-index", files=tmp_path / "responses.txt", index=tmp_path / "index"
    )
    assert "kept" in stdout
    paths = {"index": tmp_path / "index", "phrases": tmp_path / "phrases.txt"}
    run("search-index", year=2020, output=tmp_path / "out", **paths)
    counts_df = spark.read.parquet(str(tmp_path / "out" / "counts"))
    assert collect_rows(counts_df) == [("absent", 0, 0), ("made-up", 1, 1)]
