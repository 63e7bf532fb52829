"""Tests for the atomicity, idempotency and isolation of StoredTable writes."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.sources import stored_table
from millrace.sources.stored_table import ChangeId, ConcurrentChangeError, StoredTable
from tests.support import make_df, collect_rows, write_file

SCHEMA = "id bigint, name string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path):
    write_file(tmp_path / "source", SCHEMA, [(1, "a"), (2, "b")])
    return StoredTable(spark, tmp_path / "my table", SCHEMA, ["id"]).start_from(
        tmp_path / "source"
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = StoredTable(spark, tmp_path, SCHEMA)
    assert missing_table.is_absent()
    assert missing_table.read().columns == ["id", "name"]
    assert collect_rows(missing_table.read()) == []


def test_changes_persist_without_modifying_source(spark, tmp_path, table, rows):
    table.upsert(rows((2, None), (3, "c")))
    table.append(rows((4, "d")))
    table.upsert(rows((3, "C"), (4, "D")))
    reopened = table.reopen().start_from(tmp_path / "source")
    assert collect_rows(reopened.read()) == [(1, "a"), (2, None), (3, "C"), (4, "D")]
    assert collect_rows(spark.read.parquet(str(tmp_path / "source"))) == [
        (1, "a"),
        (2, "b"),
    ]


def test_staged_change_is_visible_only_after_commit(table, rows):
    change = table.stage(rows((1, "new")), "upsert")
    snapshot_df = table.reopen().read()
    assert collect_rows(change.read()) == [(1, "new"), (2, "b")]
    change.commit()
    assert collect_rows(snapshot_df) == [(1, "a"), (2, "b")]
    assert collect_rows(table.reopen().read()) == [(1, "new"), (2, "b")]


def test_rolled_back_change_cannot_be_committed(table, rows):
    change = table.stage(rows(), "replace")
    change.rollback()
    with pytest.raises(RuntimeError, match="already"):
        change.commit()
    assert collect_rows(table.reopen().read()) == [(1, "a"), (2, "b")]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_col = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise("x")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(spark.range(100).withColumn("name", failing_col))
    assert collect_rows(table.reopen().read()) == [(1, "a"), (2, "b")]


def test_append_with_change_id_is_idempotent(table, rows):
    table.append(rows((3, "first")), ChangeId("loader", 7))
    reopened = table.reopen()
    assert collect_rows(reopened.append(rows((3, "again")), ChangeId("loader", 7))) == [
        (3, "first")
    ]
    reopened.append(rows((4, "next")), ChangeId("loader", 8))
    assert collect_rows(reopened.read(), "id") == [(1,), (2,), (3,), (4,)]
    with pytest.raises(ValueError, match="older"):
        reopened.append(rows((5, "stale")), ChangeId("loader", 7))


def test_second_concurrent_writer_is_rejected(table, rows):
    concurrent_writer = table.reopen()
    table.append(rows((3, "mine")))
    with pytest.raises(ConcurrentChangeError):
        concurrent_writer.append(rows((3, "theirs")))
    assert collect_rows(table.reopen().read())[2:] == [(3, "mine")]


def test_append_missing_skips_existing_keys_including_null(table, rows):
    table.append_missing(rows((2, "again"), (None, "no id")))
    assert collect_rows(table.append_missing(rows((None, "again"), (3, "c")))) == [
        (3, "c")
    ]
    assert collect_rows(table.read()) == [(None, "no id"), (1, "a"), (2, "b"), (3, "c")]


def test_automatic_and_full_compaction_preserve_rows(table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLD_AT", 2)
    for row_id in range(2, 6):
        table.upsert(rows((row_id, "final"), (row_id + 1, "replaced next")))
    expected = [
        (1, "a"),
        *[(row_id, "final") for row_id in range(2, 6)],
        (6, "replaced next"),
    ]
    assert (collect_rows(table.read()), len(table.folders_in_use())) == (expected, 3)
    table.compact()
    assert (collect_rows(table.reopen().read()), len(table.folders_in_use())) == (
        expected,
        1,
    )


def test_empty_change_is_recorded_without_leaving_data_dir(tmp_path, table, rows):
    table.append(rows(), ChangeId("loader"))
    assert (
        collect_rows(table.reopen().append(rows((3, "late")), ChangeId("loader"))) == []
    )
    assert len(table.folders_in_use()) == 1 and not list(
        (tmp_path / "my table/data").iterdir()
    )


def test_small_changes_do_not_rewrite_large_data_dir(spark, table, rows, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLD_AT", 3)
    bulk_files = table.upsert(
        spark.range(20_000).withColumn("name", F.lit("bulk"))
    ).inputFiles()
    for row_id in range(6):
        table.upsert(rows((row_id, "small")))
        table.append(rows((-1 - row_id, "new")))
    assert (
        set(bulk_files) < set(table.read().inputFiles())
        and len(table.folders_in_use()) <= 7
    )
    counts = dict(table.read().groupBy("name").count().collect())
    assert counts == {"bulk": 19_994, "new": 6, "small": 6}


@pytest.mark.usefixtures("as_if_large")
def test_large_table_lookup_returns_only_requested_keys(table, rows):
    table.append(rows((None, "no id"), (5, "e")))
    table.upsert(rows((1, "A"), (3, "c")))
    keys_df = rows((None, ""), (1, ""), (1, ""), (4, ""), (5, ""))
    assert collect_rows(table.read_for(keys_df)) == [
        (None, "no id"),
        (1, "A"),
        (5, "e"),
    ]
    assert collect_rows(table.read_for(rows())) == []
