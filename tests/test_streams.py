"""Tests for streaming queries across multiple micro-batches and mid-batch failures."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from millrace.jobs.citations import open_quarantine
from millrace.jobs.order_changes import open_rejected_messages
from millrace.jobs.vault import Vault, open_report
from millrace.plans import streams, streams_sql
from millrace.session import temporary_settings
from millrace.sizing import SMALL_TABLE_BYTES
from millrace.sources.stored_table import FOLD_AT, ChangeId, StoredTable
from millrace.sources.tables import stream_table
from millrace.streaming.graphs import euler_verdicts
from millrace.streaming.vault import add_submissions
from millrace.streaming.words import word_counts
from tests import awkward
from tests.support import (
    add_rows,
    collect_dict,
    assert_matches_sql,
    make_df,
    collect_rows,
    stopping_at,
)


def run_with_restart(spark, tmp_path, query, source: str, last_table: str):
    """Process half the source, fail before committing the rest, then restart and compare with SQL."""
    rows = awkward.TABLES[source]
    data_dir = add_rows(tmp_path / "input", **awkward.TABLES | {source: rows[1::2]})
    query(spark, data_dir, str(tmp_path))
    add_rows(tmp_path / "input", **{source: rows[::2]})
    with stopping_at(last_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        query(spark, data_dir, str(tmp_path))
    reference_sql = getattr(streams_sql, query.__name__.upper())
    assert_matches_sql(query(spark, data_dir, str(tmp_path)), reference_sql, data_dir)


@pytest.mark.parametrize(
    ("query", "source", "last_table"),
    [
        (streams.stream_word_count, "documents", "counts"),
        (streams.stream_weight_baselines, "measurement", "baselines"),
        (streams.stream_weight_change, "measurement", "changes"),
        (streams.stream_orders_daily_totals, "order_feed", "totals"),
        (streams.stream_euler_classification, "bridges", "verdicts"),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, tmp_path, query, source, last_table
):
    run_with_restart(spark, tmp_path, query, source, last_table)


def test_restart_upserts_orders_and_quarantines_invalid_messages_once(spark, tmp_path):
    run_with_restart(
        spark, tmp_path, streams.stream_orders_upsert, "order_feed", "orders"
    )
    quarantine_df = open_rejected_messages(spark, tmp_path / "quarantine").read()
    assert list(collect_dict(quarantine_df, "feed_id", "reason")) == [
        6,
        7,
        *range(9, 25),
    ]


def test_restart_updates_keywords_and_quarantines_records_without_id_once(
    spark, tmp_path
):
    query = streams.stream_citation_keywords
    run_with_restart(spark, tmp_path, query, "citation_fetches", "keywords")
    quarantine_df = open_quarantine(spark, tmp_path / "quarantine").read()
    assert collect_rows(quarantine_df, "fetch_id", "record_no") == [(6, 1), (6, 2)]


def test_restarted_vault_stream_reuses_stored_keys(spark, tmp_path):
    data_dir = add_rows(
        tmp_path / "input", key_store=[], sealed_documents=[], doc_inbox=[(1, "a", "1")]
    )
    streams.stream_vault_add_documents(spark, data_dir, str(tmp_path))
    add_rows(
        tmp_path / "input", doc_inbox=[(2, "a", "2"), (3, "b", "{"), (4, "b", "4")]
    )
    with stopping_at("documents"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        streams.stream_vault_add_documents(spark, data_dir, str(tmp_path))
    keys = collect_dict(
        Vault.working_copy(spark, data_dir, tmp_path).keys.read(), "doc_id", "doc_key"
    )

    result_df = streams.stream_vault_add_documents(spark, data_dir, str(tmp_path))
    assert collect_rows(result_df.drop("token")) == [
        ("a", 1, keys["a"].decode(), "1"),
        ("b", 4, keys["b"].decode(), "4"),
    ]
    outcomes = collect_dict(
        open_report(spark, tmp_path / "report").read(), "submission_id", "outcome"
    )
    assert outcomes == {1: "added", 2: "exists", 3: "invalid", 4: "added"}


def test_running_stream_updates_table_one_file_per_batch(spark, tmp_path):
    data_dir = add_rows(tmp_path / "input", documents=[(1, "cat dog cat")])
    add_rows(tmp_path / "input", documents=[(2, "cat")])
    job = word_counts(
        stream_table(spark, data_dir, "documents", files_per_batch=1), str(tmp_path)
    )
    query = job.start()
    try:
        query.processAllAvailable()
        assert [progress.numInputRows for progress in query.recentProgress][:2] == [
            1,
            1,
        ]
        assert collect_rows(job.table.reopen().read()) == [("cat", 3, 2), ("dog", 1, 1)]
    finally:
        query.stop()


def test_submissions_are_processed_in_id_order_regardless_of_file_mtime(
    spark, tmp_path
):
    data_dir = add_rows(tmp_path / "input", doc_inbox=[(1, "a", "1")])
    add_rows(tmp_path / "input", doc_inbox=[(5, "a", "5")])
    first_file, second_file = sorted((tmp_path / "input/doc_inbox.parquet").iterdir())
    os.utime(second_file, (first_file.stat().st_mtime - 60,) * 2)
    vault = Vault.at(spark, tmp_path / "keys", tmp_path / "documents")
    job = add_submissions(spark, data_dir, vault, str(tmp_path), files_per_batch=1)
    assert collect_rows(job.catch_up()) == [(1, "a", "added"), (5, "a", "repeated")]

    add_rows(tmp_path / "input", doc_inbox=[(3, "b", "3")])
    with pytest.raises(StreamingQueryException, match="Submission 3 came after 5"):
        job.catch_up()


def test_micro_batch_cost_is_independent_of_history_size(spark, tmp_path, monkeypatch):
    original_read_for = StoredTable.read_for

    def read_and_assert_single_row(table, keys_df):
        matched_df = original_read_for(table, keys_df)
        assert matched_df.count() == 1
        return matched_df

    chain_df = make_df(
        spark, "bridges", [(n, 1, f"n{n}", f"n{n + 1}") for n in range(30_000)]
    )
    job = euler_verdicts(chain_df, str(tmp_path))
    settings = {
        SMALL_TABLE_BYTES.setting: 50_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, settings):
        job.store(chain_df, ChangeId("stream", 0))
        monkeypatch.setattr(StoredTable, "read_for", read_and_assert_single_row)
        for batch_id in range(1, 31):
            self_loop_df = make_df(spark, "bridges", [(-batch_id, 1, "n7", "n7")])
            job.store(self_loop_df, ChangeId("stream", batch_id))
            assert len(job.table.folders_in_use()) <= FOLD_AT + 1
    assert collect_rows(job.table.read()) == [(1, 30_030, 2, 62, "path")]
