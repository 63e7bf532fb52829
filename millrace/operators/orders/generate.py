"""Deterministic synthetic orders for load tests of any size."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.values import choose_by_position
from millrace.operators.orders.rules import STATUSES

# Generated values cycle through the ranges defined by these constants.
CUSTOMER_COUNT = 5000
START_DATE = date(2024, 1, 1)
DAY_COUNT = 365
AMOUNT_STEP = 37
AMOUNT_SPAN = 50_000
MIN_AMOUNT = 100

_NUMBERS_PER_TASK = 5_000_000


def number_series_sql(spark: SparkSession, count: int) -> str:
    """Build a query that generates ``n`` from 0 to ``count - 1`` in partitions of bounded size."""
    if count < 0:
        raise ValueError("The count can't be negative.")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // _NUMBERS_PER_TASK
    )
    return f"SELECT id AS n FROM range(0, {count:d}, 1, {num_partitions:d})"


def number_series(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame with column ``n`` ranging from 0 to ``count - 1``."""
    return spark.sql(number_series_sql(spark, count))


def generate_orders(numbers: DataFrame) -> DataFrame:
    """Generate one order per input row, deriving every value from ``n`` alone."""
    n = F.col("n")
    return numbers.select(
        (n + 1).alias("order_id"),
        (n % CUSTOMER_COUNT + 1).alias("customer_id"),
        F.date_add(F.lit(START_DATE), (n % DAY_COUNT).cast("int")).alias("order_date"),
        (n * AMOUNT_STEP % AMOUNT_SPAN + MIN_AMOUNT).alias("amount_cents"),
        choose_by_position(n % len(STATUSES) + 1, STATUSES).alias("status"),
        F.concat(F.lit("row "), n).alias("notes"),
    )
