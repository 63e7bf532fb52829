"""Counts, sums and means over numeric columns and key-value pairs.

All aggregations use map-side combining, so a hot key shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import finite_or_null
from millrace.operators.ordering import rank_descending


def compute_count_and_sums(df: DataFrame, value_col: str) -> DataFrame:
    """Return an integer column's count, sum, doubled sum, and even-value count and sum in one row."""
    value = F.col(value_col).cast("long")
    even_value = F.when(value % 2 == 0, value)
    return df.agg(
        F.count(value).alias("number_count"),
        F.sum(value).alias("total"),
        F.sum(value * 2).alias("doubled_total"),
        F.count(even_value).alias("even_count"),
        F.sum(even_value).alias("even_total"),
    )


def filter_squares_above(df: DataFrame, value_col: str, threshold: int) -> DataFrame:
    """Add the exact square of an integer column and keep rows where it exceeds the threshold."""
    value = F.col(value_col).cast("long")
    return df.withColumn("squared", value * value).filter(F.col("squared") > threshold)


def mean_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the sum, count and mean for each key.

    The mean is derived from the exact sum, so it does not depend on row order.
    """
    totals = df.groupBy(key_col).agg(
        F.sum(value_col).alias("total"), F.count(value_col).alias("pair_count")
    )
    return totals.withColumn("mean", F.try_divide("total", "pair_count"))


def aggregate_sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count and sum ``(product_id, amount)`` sales by product ``category``.

    Sales of unknown products get a null category. Pre-aggregating leaves one row per product, so
    popular products don't skew the join.
    """
    product_totals = sales.groupBy("product_id").agg(
        F.count("*").alias("sales"), F.sum(finite_or_null("amount")).alias("amount")
    )
    return (
        product_totals.join(products, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("sales").alias("sale_count"), F.sum("amount").alias("total_amount"))
    )


def rank_products_by_quantity(purchases: DataFrame) -> DataFrame:
    """Rank products by total quantity, rounding each purchase's ``quantity`` to an integer."""
    totals = (
        purchases.select(
            "product_id",
            F.round(finite_or_null("quantity")).cast("long").alias("units"),
        )
        .dropna()
        .groupBy("product_id")
        .agg(F.sum("units").alias("total_quantity"))
    )
    return rank_descending(totals, "total_quantity")
