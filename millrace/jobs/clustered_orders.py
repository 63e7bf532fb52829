"""A single copy of the orders, clustered for lookups by order id, customer and status.

The table is partitioned by hashes of the status, customer id and order id, so each lookup can prune
partitions. Within a partition, orders are sorted by status, customer and date, which lets Parquet
skip row groups and pages by min/max statistics. Each row group has a Bloom filter on the order id.
Writes are range-partitioned, so a skewed status or customer doesn't overload a single task.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sources.folders import Folder
from millrace.sources.tables import ORDER_SCHEMA

_MANIFEST = "layout.json"
_STATUS_PARTS = 16
_ROWS_PER_PAGE = 1000


class ClusteredOrders:
    """A fully written clustered orders table. Any session can open it.

    Use ``sources.statistics.collect_scan_metrics`` to measure how much data a query scans.
    """

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder(spark, location)
        if folder.last_name(_MANIFEST) is None:
            raise FileNotFoundError(f"{location} holds no complete store of orders.")
        self._parts: dict[str, int] = folder.read_json(_MANIFEST)
        partition_schema = ", ".join(f"{name}_part long" for name in self._parts)
        schema = f"{ORDER_SCHEMA}, status_key string, {partition_schema}"
        self._rows = spark.read.schema(schema).parquet(f"{folder.path}/orders")

    @classmethod
    def store(
        cls,
        orders: DataFrame,
        location: str,
        rows_per_group: int = 100_000,
        rows_per_cell: int = 100_000_000,
    ) -> ClusteredOrders:
        """Write the orders to a new folder.

        A lookup by id reads one row group. The partition count scales with the table, so that each
        cell (a pair of customer and order id hash buckets) holds about ``rows_per_cell`` rows.
        """
        num_rows = max(orders.count(), 1)
        num_buckets = math.ceil(math.sqrt(num_rows / rows_per_cell))
        bucket_counts = {
            "status_key": _STATUS_PARTS,
            "customer_id": num_buckets,
            "order_id": num_buckets,
        }
        partition_columns = {
            f"{name}_part": _part(F.col(name), count)
            for name, count in bucket_counts.items()
        }
        sort_columns = [
            *partition_columns,
            "status_key",
            "customer_id",
            "order_date",
            "order_id",
        ]
        options = {
            "parquet.block.row.count.limit": rows_per_group,
            "parquet.page.row.count.limit": _ROWS_PER_PAGE,
            "parquet.enable.dictionary#order_id": False,
            "parquet.bloom.filter.enabled#order_id": True,
            "parquet.bloom.filter.expected.ndv#order_id": min(num_rows, rows_per_group),
            "parquet.bloom.filter.fpp#order_id": "0.0001",
        }
        typed = orders.to(StructType.fromDDL(ORDER_SCHEMA))
        keyed = typed.withColumn("status_key", F.lower("status"))
        clustered = (
            keyed.withColumns(partition_columns)
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        clustered.write.options(**options).partitionBy(*partition_columns).parquet(
            f"{location}/orders"
        )
        Folder(orders.sparkSession, location).publish_json(_MANIFEST, bucket_counts)
        return cls(orders.sparkSession, location)

    def by_order(self, order_id: int) -> DataFrame:
        """Return the order with the given id, if it exists."""
        return self._having("order_id", F.lit(order_id).cast("long"))

    def by_customer_dates(
        self, customer_id: int, start_date: date, end_date: date
    ) -> DataFrame:
        """Return a customer's orders within an inclusive date range."""
        customer_orders = self._having("customer_id", F.lit(customer_id).cast("long"))
        # Pass dates as ISO strings, so that dates in any year reach Spark unchanged.
        bounds = (F.lit(day.isoformat()).cast("date") for day in (start_date, end_date))
        return customer_orders.filter(F.col("order_date").between(*bounds))

    def by_status(self, status: str) -> DataFrame:
        """Return the orders with the given status, ignoring case but not trimming whitespace."""
        return self._having("status_key", F.lower(F.lit(status)))

    def _having(self, column: str, value: Column) -> DataFrame:
        partition_filter = F.col(f"{column}_part") == _part(value, self._parts[column])
        matched = self._rows.filter(partition_filter & (F.col(column) == value))
        return matched.select(StructType.fromDDL(ORDER_SCHEMA).names)


def _part(value: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(num_buckets))
