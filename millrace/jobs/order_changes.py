"""Update, insert and merge operations on a stored orders table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.constraints import ConstraintError, insert_outcomes
from millrace.operators.orders.feed import (
    find_invalid_messages,
    get_latest_valid_versions,
)
from millrace.operators.orders.rules import ORDER_RULES
from millrace.operators.profiling import diff_column_pairs
from millrace.scratch import materialize
from millrace.sources.stored_table import ChangeId, PendingChange, StoredTable
from millrace.sources.tables import ORDER_SCHEMA, SCHEMAS


def open_orders(spark: SparkSession, path: str) -> StoredTable:
    """Open the orders table at ``path``."""
    return StoredTable(spark, path, ORDER_SCHEMA, ["order_id"])


def open_rejected_messages(spark: SparkSession, path: str) -> StoredTable:
    """Open the quarantine table, which has one row per rejected feed message with its ``reason``."""
    return StoredTable(
        spark, path, f"{SCHEMAS['order_feed']}, reason string", ["feed_id"]
    )


def preview_update(
    orders: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Return the old and new values for an update without applying it."""
    _validate_assignments(orders, assignments)
    pairs = {
        name: (orders[name], assignments.get(name, orders[name]))
        for name in orders.columns
    }
    return diff_column_pairs(orders.filter(condition), "order_id", pairs)


def stage_update(
    orders: StoredTable, condition: Column, assignments: Mapping[str, Column]
) -> PendingChange:
    """Stage an update, writing only the orders that match the condition."""
    return orders.stage(
        _apply_assignments(orders.read().filter(condition), assignments), "upsert"
    )


def stage_status_change(
    orders: StoredTable, order_id: int, status: str
) -> PendingChange:
    """Stage a status update for one order."""
    if status is None or len(status) > ORDER_RULES.max_lengths["status"]:
        raise ConstraintError(f"{status!r} can't be stored as a status.")
    return stage_update(
        orders, F.col("order_id") == order_id, {"status": F.lit(status)}
    )


def stage_range_increment(
    orders: StoredTable, first_id: int, last_id: int, cents: int
) -> PendingChange:
    """Stage an update that adds ``cents`` to the orders in an inclusive id range."""
    return stage_update(
        orders,
        F.col("order_id").between(first_id, last_id),
        _build_increment_assignment(cents),
    )


def increment_all(orders: StoredTable, cents: int, change_name: str) -> None:
    """Add ``cents`` to every order, using ``change_name`` as the idempotency key."""
    orders.replace(
        _apply_assignments(orders.read(), _build_increment_assignment(cents)),
        ChangeId(change_name),
    )


def insert_new_orders(
    orders: StoredTable, feed: DataFrame, quarantine: StoredTable, strict: bool = False
) -> DataFrame:
    """Append the feed's valid orders with new keys, and return every message's ``outcome``.

    Nothing is overwritten. With ``strict``, any rejected message raises ``ConstraintError`` and
    leaves the orders table unchanged.
    """
    outcomes = materialize(insert_outcomes(feed, orders.read(), ORDER_RULES, "feed_id"))
    rejected = outcomes.filter("outcome != 'inserted'").withColumnRenamed(
        "outcome", "reason"
    )
    quarantine.append_missing(rejected)
    if strict and not rejected.isEmpty():
        raise ConstraintError(
            f"Nothing was inserted; the refused rows are in {quarantine.path}."
        )
    orders.append(outcomes.filter("outcome = 'inserted'"))
    return outcomes.select("feed_id", "order_id", "outcome")


def merge_feed(
    orders: StoredTable, feed: DataFrame, quarantine: StoredTable
) -> DataFrame:
    """Atomically upsert each order's latest valid version, and quarantine invalid messages.

    Returns the upserted orders with their ``origin``: ``updated`` or ``inserted``.
    """
    quarantine.append_missing(find_invalid_messages(feed))
    existing = orders.read().select("order_id", F.lit("updated").alias("origin"))
    merged = orders.upsert(get_latest_valid_versions(feed))
    return merged.join(existing, "order_id", "left").fillna({"origin": "inserted"})


def _build_increment_assignment(cents: int) -> dict[str, Column]:
    return {"amount_cents": F.col("amount_cents") + cents}


def _apply_assignments(
    orders: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    _validate_assignments(orders, assignments)
    return orders.withColumns(dict(assignments))


def _validate_assignments(orders: DataFrame, assignments: Mapping[str, Column]) -> None:
    assignable = set(orders.columns) - {"order_id"}
    if not assignable.issuperset(assignments):
        raise ValueError(f"Only these columns can be assigned: {sorted(assignable)}.")
