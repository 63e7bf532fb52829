"""The feed of new and changed orders. Rows with one ``feed_id`` are copies of one message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import elapsed_seconds
from millrace.operators.ordering import latest_rows
from millrace.operators.orders.rules import ORDER_COLUMNS, ORDER_RULES
from millrace.operators.profiling import changed_values

# Which version of an order is newer. Arrival time plays no part, and no time counts as earliest.
VERSION_ORDER = ("changed_at", "feed_id")


def latest_valid_versions(feed: DataFrame) -> DataFrame:
    """The newest version of each order among the messages that keep the rules."""
    valid = feed.filter(ORDER_RULES.is_valid()).select(*ORDER_COLUMNS, *VERSION_ORDER)
    return latest_rows(valid, ["order_id"], VERSION_ORDER)


def invalid_messages(feed: DataFrame) -> DataFrame:
    """Each message that breaks a rule once, with the broken rules as its ``reason``."""
    invalid = feed.filter(~ORDER_RULES.is_valid()).distinct()
    return invalid.withColumn("reason", ORDER_RULES.violations())


def preview_changes(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """The values of existing orders that merging the feed would replace."""
    return changed_values(orders, latest_valid_versions(feed), "order_id")


def delays_per_day(feed: DataFrame) -> DataFrame:
    """Per day of arrival, the seconds from a change to its message; clock errors can be below 0."""
    delay = elapsed_seconds("changed_at", "received_at")
    return (
        feed.select("feed_id", "changed_at", "received_at")
        .distinct()
        .groupBy(F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.count(delay).alias("timed_count"),
            F.min(delay).cast("double").alias("min_seconds"),
            F.max(delay).cast("double").alias("max_seconds"),
            F.try_divide(F.sum(delay).cast("double"), F.count(delay)).alias(
                "mean_seconds"
            ),
        )
    )


def dated_messages(feed: DataFrame) -> DataFrame:
    """Each message that has a time of change and a status once, with its ``change_date``."""
    return (
        feed.filter("changed_at IS NOT NULL AND status IS NOT NULL")
        .select(
            "feed_id",
            F.to_date("changed_at").alias("change_date"),
            "status",
            "amount_cents",
        )
        .distinct()
    )


def revised_totals(totals: DataFrame, messages: DataFrame) -> DataFrame:
    """The totals per day and status that new ``dated_messages`` touch, with these added."""
    day = ["change_date", "status"]
    added = messages.groupBy(*day).agg(
        F.count("*").alias("message_count"), F.sum("amount_cents").alias("sum_amount")
    )
    return (
        added.unionByName(totals.join(added, day, "left_semi"))
        .groupBy(*day)
        .agg(*[F.sum(name).alias(name) for name in ("message_count", "sum_amount")])
    )
