"""Lookups and reports on the keyed orders table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.values import distinct_sketch
from millrace.operators.orders.rules import STATUSES

OTHER_STATUS = "other"

_BY_STATUS_AND_DATE_SQL = """
    SELECT order_id, customer_id, order_date, amount_cents, status
    FROM IDENTIFIER(:view)
    WHERE order_date BETWEEN :first_day AND :last_day
      AND array_contains(CAST(:statuses AS ARRAY<STRING>), lower(status))
"""


def order_totals() -> list[Column]:
    """Return the ``cnt`` and ``sum_amount`` aggregates. Both are 0 for empty input."""
    return [
        F.count("*").alias("cnt"),
        F.zeroifnull(F.sum("amount_cents")).alias("sum_amount"),
    ]


def find_order(orders: DataFrame, order_id: int) -> DataFrame:
    """Look up an order by ID. Predicate pushdown skips row groups using min/max statistics."""
    return orders.filter(F.col("order_id") == order_id)


def summarize_customer_range(
    orders: DataFrame, customer_id: int, start_date: date, end_date: date
) -> DataFrame:
    """Return a customer's order totals for an inclusive date range, or no row if none match."""
    return (
        orders.filter(F.col("customer_id") == customer_id)
        .filter(F.col("order_date").between(start_date, end_date))
        .groupBy("customer_id")
        .agg(*order_totals())
    )


def select_from_view(
    spark: SparkSession,
    view: str,
    statuses: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Select orders from a view by status (case-insensitive) and inclusive date range.

    Arguments are bound as query parameters to prevent SQL injection.
    """
    params = {
        "view": view,
        "statuses": F.lit([status.lower() for status in statuses]),
        "first_day": start_date,
        "last_day": end_date,
    }
    return spark.sql(_BY_STATUS_AND_DATE_SQL, args=params)


def summarize_by_customer_status(orders: DataFrame) -> DataFrame:
    """Compute order totals and the maximum order ID and date by customer and status."""
    return orders.groupBy("customer_id", "status").agg(
        *order_totals(),
        F.max("order_id").alias("last_order_id"),
        F.max("order_date").alias("last_order_date"),
    )


def summarize_by_customer_month(orders: DataFrame) -> DataFrame:
    """Compute each customer's monthly totals and running amount.

    The window runs after the aggregation, so it sees one row per month even for a hot customer.
    """
    monthly_totals = orders.groupBy("customer_id", _month_start()).agg(*order_totals())
    window = Window.partitionBy("customer_id").orderBy("month_start")
    return monthly_totals.withColumn("running_amount", F.sum("sum_amount").over(window))


def build_daily_status_grid(orders: DataFrame) -> DataFrame:
    """Return zero-filled totals for every status and date from the first order to the last."""
    status = F.when(F.col("status").isin(*STATUSES), F.col("status")).otherwise(
        OTHER_STATUS
    )
    totals = orders.groupBy("order_date", status.alias("status")).agg(*order_totals())
    grid = (
        orders.agg(F.sequence(F.min("order_date"), F.max("order_date")).alias("days"))
        .select(F.explode("days").alias("order_date"))
        .withColumn("status", F.explode(F.lit([*STATUSES, OTHER_STATUS])))
    )
    return grid.join(totals, ["order_date", "status"], "left").fillna(
        0, ["cnt", "sum_amount"]
    )


def approx_customers_per_month(orders: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts.

    The cumulative estimate merges one fixed-size HLL sketch per month, so orders are scanned once.
    """
    monthly_sketches = orders.groupBy(_month_start()).agg(
        F.count("*").alias("cnt"), distinct_sketch("customer_id").alias("customers")
    )
    cumulative_sketch = F.hll_union_agg("customers").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "cnt",
        F.hll_sketch_estimate("customers").alias("customer_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
    )


def _month_start() -> Column:
    return F.trunc("order_date", "month").alias("month_start")
