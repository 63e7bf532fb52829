"""Order queries. Table changes are applied to a working copy in the shared scratch directory."""

import logging
import re
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import order_changes, order_loads
from millrace.jobs.clustered_orders import ClusteredOrders
from millrace.operators import constraints, profiling
from millrace.operators.constraints import Rules
from millrace.operators.orders import feed, ledger
from millrace.operators.orders.rules import ORDER_RULES
from millrace.scratch import materialize, new_folder
from millrace.sources import statistics
from millrace.sources.catalog import Database
from millrace.sources.jdbc import Connection, database_or_embedded
from millrace.sources.stored_table import StoredTable
from millrace.sources.tables import ORDER_SCHEMA, read_table, table_path

log = logging.getLogger(__name__)

FIRST_DAY = date(2024, 3, 1)
LAST_DAY = date(2024, 6, 30)
ORDERS_VIEW = "ledger_orders"
ANALYZED_TABLE = "orders_analyzed"


def orders_point_lookup(
    spark: SparkSession, data_dir: str, order_id: int = 12345
) -> DataFrame:
    """Look up a single order by primary key."""
    return ledger.find_order(_read_ledger(spark, data_dir), order_id)


def orders_customer_range_summary(
    spark: SparkSession,
    data_dir: str,
    customer_id: int = 42,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return one customer's order count and total amount within a date range."""
    return ledger.summarize_customer_range(
        _read_ledger(spark, data_dir), customer_id, first_day, last_day
    )


def orders_parameterized_view(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] = ("paid", "shipped"),
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Filter orders by status and date range with a parameterized query on a temp view."""
    _read_ledger(spark, data_dir).createOrReplaceTempView(ORDERS_VIEW)
    return ledger.select_from_view(spark, ORDERS_VIEW, statuses, first_day, last_day)


def orders_customer_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly order count, total amount and running total."""
    return ledger.summarize_by_customer_month(_read_ledger(spark, data_dir))


def orders_daily_status_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per day and status, filling missing combinations with zero."""
    return ledger.build_daily_status_grid(_read_ledger(spark, data_dir))


def approx_customers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly and cumulative distinct customer counts."""
    return ledger.approx_customers_per_month(_read_ledger(spark, data_dir))


def orders_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ledger column: row count, null count, min, max and approximate cardinality."""
    return profiling.compute_column_statistics(_read_ledger(spark, data_dir))


def order_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily feed latency, in seconds from order change to message arrival."""
    return feed.compute_daily_delays(_read_feed(spark, data_dir))


def orders_check_constraints(
    spark: SparkSession, data_dir: str, rules: Rules = ORDER_RULES
) -> DataFrame:
    """Return the feed messages that violate a key, not-null, range or length constraint."""
    return constraints.find_violations(_read_feed(spark, data_dir), rules, "feed_id")


def orders_preview_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the feed merge, returning the old and new values without writing them."""
    return feed.preview_changes(
        _read_ledger(spark, data_dir), _read_feed(spark, data_dir)
    )


def orders_preview_update(
    spark: SparkSession,
    data_dir: str,
    old_status: str = "shipped",
    new_status: str = "closed",
) -> DataFrame:
    """Dry-run a bulk update from one status to another, returning the old and new values."""
    return order_changes.preview_update(
        _read_ledger(spark, data_dir),
        F.col("status") == old_status,
        {"status": F.lit(new_status)},
    )


def orders_generate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one synthetic order per ledger row into a new typed table and read it back."""
    return order_loads.load_generated_orders(
        _get_database(spark), _read_ledger(spark, data_dir).count()
    )


def orders_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger into a table, truncate and reload with twice the rows, and summarize it."""
    database = _get_database(spark)
    loaded_orders = order_loads.load_orders(database, _read_ledger(spark, data_dir))
    order_loads.truncate_and_reload(database, 2 * loaded_orders.count())
    return ledger.summarize_by_customer_status(database.read(order_loads.ORDERS_TABLE))


def orders_clone_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the ledger to three storage formats and compute totals for each copy."""
    copies = order_loads.copy_to_each_format(
        _get_database(spark), _read_ledger(spark, data_dir)
    )
    null_notes = F.count_if(F.isnull("notes")).alias("null_notes")
    return profiling.compute_table_totals(
        copies, "engine", *ledger.order_totals(), null_notes
    )


def orders_table_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the ledger to three storage formats and report each copy's row count and byte size."""
    database = _get_database(spark)
    copies = order_loads.copy_to_each_format(database, _read_ledger(spark, data_dir))
    return database.footprint([order_loads.copy_name(label) for label in copies])


def orders_database_round_trip(
    spark: SparkSession, data_dir: str, connection: Connection | None = None
) -> DataFrame:
    """Write the ledger over JDBC to a table with a primary key and read it back."""
    with database_or_embedded(spark, connection) as database:
        return materialize(
            order_loads.export_orders(_read_ledger(spark, data_dir), database)
        )


def orders_update_rollback(
    spark: SparkSession, data_dir: str, order_id: int = 10, status: str = "closed"
) -> DataFrame:
    """Return an order's status before, during and after an update, for both rollback and commit."""

    def hash_rows(orders: DataFrame) -> DataFrame:
        return orders.select("order_id", profiling.row_hash(orders).alias("row_hash"))

    def get_order_status(orders: DataFrame) -> Column:
        return ledger.find_order(orders, order_id).select("status").scalar()

    def run_transaction(outcome: str) -> DataFrame:
        table = _create_working_copy(spark, data_dir)
        staged_change = order_changes.stage_status_change(table, order_id, status)
        if outcome == "kept":
            staged_change.commit()
        else:
            staged_change.rollback()
        original_orders = _read_ledger(spark, data_dir)
        reopened_table = table.reopen()
        is_unchanged = (F.count("*") == 2) & (F.min("row_hash") == F.max("row_hash"))
        return (
            hash_rows(original_orders)
            .union(reopened_table.read(hash_rows))
            .groupBy("order_id")
            .agg(is_unchanged.alias("is_same"))
            .agg(F.count_if(~F.col("is_same")).alias("rows_differing"))
            .select(
                F.lit(outcome).alias("ending"),
                F.lit(order_id).cast("long").alias("order_id"),
                get_order_status(original_orders).alias("status_before"),
                get_order_status(staged_change.rows).alias("status_pending"),
                get_order_status(reopened_table.read()).alias("status_after"),
                "rows_differing",
            )
            .filter(F.isnotnull("status_before"))
        )

    return run_transaction("rolled_back").union(run_transaction("kept"))


def orders_range_update(
    spark: SparkSession,
    data_dir: str,
    first_id: int = 1,
    last_id: int = 50_000,
    cents: int = 1,
) -> DataFrame:
    """Increment amounts in an ID range and return all orders with the amounts read before commit."""
    table = _create_working_copy(spark, data_dir)
    staged_change = order_changes.stage_range_increment(table, first_id, last_id, cents)
    pre_commit_snapshot = table.reopen().read()
    staged_change.commit()
    pre_commit_amounts = pre_commit_snapshot.select(
        "order_id", F.col("amount_cents").alias("amount_while_pending")
    )
    return table.read().join(pre_commit_amounts, "order_id")


def orders_full_update(spark: SparkSession, data_dir: str, cents: int = 1) -> DataFrame:
    """Increment every order amount exactly once and return all orders."""
    table = _create_working_copy(spark, data_dir)
    order_changes.increment_all(table, cents, change_name="raise all amounts")
    return table.read()


def orders_insert_unique(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Insert feed messages under a unique key constraint and return each message's outcome."""
    return order_changes.insert_new_orders(
        _create_working_copy(spark, data_dir),
        _read_feed(spark, data_dir),
        _create_rejects_table(spark),
        strict,
    )


def orders_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return all orders, labeled ``kept``, ``updated`` or ``inserted``."""
    table = _create_working_copy(spark, data_dir)
    upserted_orders = order_changes.merge_feed(
        table, _read_feed(spark, data_dir), _create_rejects_table(spark)
    )
    unchanged_orders = table.read().join(upserted_orders, "order_id", "left_anti")
    return upserted_orders.union(unchanged_orders.withColumn("origin", F.lit("kept")))


def orders_indexed_reads(
    spark: SparkSession,
    data_dir: str,
    order_id: int = 12345,
    customer_id: int = 42,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    status: str = "new",
) -> DataFrame:
    """Cluster orders for selective reads, then query by ID, by customer and date, and by status."""
    clustered_orders = ClusteredOrders.store(
        _read_ledger(spark, data_dir), new_folder(spark, "clustered-orders")
    )
    results = {
        "by_order": clustered_orders.by_order(order_id),
        "by_customer_dates": clustered_orders.by_customer_dates(
            customer_id, first_day, last_day
        ),
        "by_status": clustered_orders.by_status(status),
    }
    for query_name, df in results.items():
        log.info("Request %s: %s.", query_name, statistics.collect_scan_metrics(df))
    labeled_results = (
        df.select(F.lit(name).alias("request"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.union, labeled_results)


def orders_stored_histograms(
    spark: SparkSession, data_dir: str, bins: int = statistics.DEFAULT_BINS
) -> DataFrame:
    """Analyze a copy of the orders table and return its column histograms from the catalog."""
    database = _get_database(spark)
    database.recreate(ANALYZED_TABLE, ORDER_SCHEMA)
    database.insert(ANALYZED_TABLE, _read_ledger(spark, data_dir))
    statistics.analyze_columns(spark, database.qualified(ANALYZED_TABLE), bins)
    return statistics.read_histograms(spark, database.qualified(ANALYZED_TABLE))


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_ledger")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def _create_working_copy(spark: SparkSession, data_dir: str) -> StoredTable:
    table = order_changes.open_orders(spark, new_folder(spark, "orders"))
    return table.start_from(table_path(data_dir, "order_ledger"))


def _create_rejects_table(spark: SparkSession) -> StoredTable:
    return order_changes.open_rejected_messages(
        spark, new_folder(spark, "refused-orders")
    )


def _get_database(spark: SparkSession) -> Database:
    """Return a database scoped to this Spark application, so reruns overwrite the same tables."""
    app_id = re.sub(r"\W", "_", spark.sparkContext.applicationId)
    return Database(spark, f"millrace_{app_id}", new_folder(spark, "database"))
