"""Streaming queries that process all available input and return the resulting table.

Pass the ``location`` of a previous run to process only the files added since that run.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.vault import Vault
from millrace.operators.vault import read_back
from millrace.scratch import new_folder
from millrace.sizing import ensure_parallelism
from millrace.sources.tables import read_table, read_tables, stream_table, table_path
from millrace.streaming import citations, graphs, measurements, orders, vault, words


def stream_word_count(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the occurrence count and line count of each word across all documents."""
    lines = stream_table(spark, data_dir, "documents")
    lines = ensure_parallelism(
        lines, sized_like=read_table(spark, data_dir, "documents")
    )
    return words.word_counts(lines, _resolve_location(spark, location)).catch_up()


def stream_weight_baselines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the first and latest weight for each person."""
    readings = stream_table(spark, data_dir, "measurement")
    concept = read_table(spark, data_dir, "concept")
    return measurements.weight_baselines(
        readings, concept, _resolve_location(spark, location)
    ).catch_up()


def stream_weight_change(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the distinct weight changes relative to the data mart baseline."""
    readings = stream_table(spark, data_dir, "measurement")
    mart, concept = read_tables(spark, data_dir, "dm_measurements", "concept")
    return measurements.weight_changes(
        readings, mart, concept, _resolve_location(spark, location)
    ).catch_up()


def stream_orders_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the ledger upserted with each order's latest valid version and source message ID."""
    messages = stream_table(spark, data_dir, "order_feed")
    ledger_path = table_path(data_dir, "order_ledger")
    job = orders.current_orders(
        messages, _resolve_location(spark, location), ledger_path
    )
    return job.catch_up().drop("changed_at")


def stream_orders_daily_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return message counts and total amounts by change date and status."""
    messages = stream_table(spark, data_dir, "order_feed")
    return orders.daily_totals(messages, _resolve_location(spark, location)).catch_up()


def stream_citation_keywords(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the current keywords for each publication."""
    fetches = stream_table(spark, data_dir, "citation_fetches")
    keywords = citations.current_keywords(
        fetches, _resolve_location(spark, location)
    ).catch_up()
    return keywords.select("pmid", "fetch_id", "keywords_json")


def stream_vault_add_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Add documents to a vault working copy and return their keys, tokens and decrypted text."""
    location = _resolve_location(spark, location)
    vault_copy = Vault.working_copy(spark, data_dir, location)
    outcomes = vault.add_submissions(spark, data_dir, vault_copy, location).catch_up()
    added_docs = outcomes.filter("outcome = 'added'").select("doc_id", "submission_id")
    return read_back(added_docs, *vault_copy.read())


def stream_euler_classification(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Summarize each map's bridges, odd-degree nodes, maximum degree and Euler classification."""
    bridges = stream_table(spark, data_dir, "bridges")
    return graphs.euler_verdicts(bridges, _resolve_location(spark, location)).catch_up()


def _resolve_location(spark: SparkSession, location: str | None) -> str:
    return location or new_folder(spark, "stream")
