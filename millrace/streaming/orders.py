"""Streaming jobs for the order feed that handle late, duplicate and out-of-order messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.jobs.order_changes import open_rejected_messages
from millrace.operators.ordering import filter_newer_rows
from millrace.operators.orders import feed
from millrace.sources.stored_table import ChangeId, StoredTable
from millrace.sources.tables import ORDER_SCHEMA
from millrace.streaming.runner import StreamJob


def current_orders(
    messages: DataFrame, location: str, ledger_path: str | None = None
) -> StreamJob:
    """Upsert each order's latest valid version into ``orders``; send invalid ones to ``quarantine``.

    The table is initialized from the Parquet ledger, if given. Each row stores its version, so
    a late-arriving older version never overwrites a newer one.
    """
    spark = messages.sparkSession
    schema = f"{ORDER_SCHEMA}, feed_id bigint, changed_at timestamp_ntz"
    table = StoredTable(spark, f"{location}/orders", schema, ["order_id"])
    if ledger_path is not None:
        table.start_from(ledger_path)
    quarantine = open_rejected_messages(spark, f"{location}/quarantine")

    def process_batch(batch_df: DataFrame, _: ChangeId) -> None:
        quarantine.append_missing(feed.find_invalid_messages(batch_df))
        stored_feed_df = table.read_for(batch_df).filter(F.isnotnull("feed_id"))
        latest_df = feed.get_latest_valid_versions(batch_df)
        table.upsert(
            filter_newer_rows(
                latest_df, stored_feed_df, ["order_id"], feed.VERSION_ORDER
            )
        )

    return StreamJob(messages, process_batch, table, location)


def daily_totals(messages: DataFrame, location: str) -> StreamJob:
    """Maintain message counts and total amounts by change date and status in ``totals``.

    Messages are deduplicated against a table of those already processed. Spark's built-in
    streaming deduplication would shuffle all copies of a message to one task without partial
    aggregation.
    """
    spark = messages.sparkSession
    processed_messages = StoredTable(
        spark,
        f"{location}/counted",
        "feed_id bigint, change_date date, status string, amount_cents bigint",
        ["feed_id"],
    )
    totals = StoredTable(
        spark,
        f"{location}/totals",
        "change_date date, status string, message_count bigint, sum_amount bigint",
        ["change_date", "status"],
    )

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        new_df = feed.get_dated_messages(batch_df).join(
            processed_messages.read_for(batch_df), "feed_id", "left_anti"
        )
        new_df = processed_messages.append(new_df, change_id)
        totals.upsert(
            feed.update_daily_totals(totals.read_for(new_df), new_df), change_id
        )

    return StreamJob(messages, process_batch, totals, location)
