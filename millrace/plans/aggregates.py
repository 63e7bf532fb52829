"""Word count and numeric aggregation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import totals, words
from millrace.operators.word_usage import compute_word_usage
from millrace.sizing import ensure_parallelism
from millrace.sources.tables import read_table


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into one row per word, with its position."""
    return words.tokenize_words(_read_documents(spark, data_dir), "text")


def word_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts across all documents, sorted by descending frequency."""
    return words.rank_words(_read_documents(spark, data_dir), "text")


def top_words(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the ``count`` most frequent words in the documents."""
    return words.top_words(_read_documents(spark, data_dir), "text", count)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return approximate counts for words with a relative frequency of at least ``min_share``."""
    return words.find_frequent_words(
        _read_documents(spark, data_dir), "text", min_share
    )


def map_reduce_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's count and top three documents with Python map and reduce functions."""
    return compute_word_usage(_read_documents(spark, data_dir))


def number_count_and_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and sums over all order amounts, doubled amounts and even amounts."""
    return totals.compute_count_and_sums(
        read_table(spark, data_dir, "order_ledger"), "amount_cents"
    )


def squares_above_threshold(
    spark: SparkSession, data_dir: str, threshold: int = 20
) -> DataFrame:
    """Return the order amounts whose square exceeds ``threshold``."""
    amounts = read_table(spark, data_dir, "order_ledger").select(
        "order_id", "amount_cents"
    )
    return totals.filter_squares_above(amounts, "amount_cents", threshold)


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of order amounts per customer."""
    orders = read_table(spark, data_dir, "order_ledger")
    return totals.mean_by_key(orders, "customer_id", "amount_cents")


def category_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count and total amount per product category."""
    products = read_table(spark, data_dir, "part").select(
        F.col("p_partkey").alias("product_id"), F.col("p_type").alias("category")
    )
    return totals.aggregate_sales_by_category(_read_sales(spark, data_dir), products)


def product_quantity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold, in descending order."""
    return totals.rank_products_by_quantity(_read_sales(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem").withColumnsRenamed(
        {
            "l_partkey": "product_id",
            "l_quantity": "quantity",
            "l_extendedprice": "amount",
        }
    )
