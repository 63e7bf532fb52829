"""Column statistics in the Spark catalog, optimizer row estimates and scan metrics.

Statistics are stored in the catalog, so use a metastore to persist them across sessions.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from millrace.functions.sql_text import plain_name
from millrace.functions.values import constant
from millrace.session import temporary_settings

DEFAULT_BINS = 32

_BOUNDS_PATTERN = re.compile(r"lower_bound: (\S+), upper_bound: (\S+),")
_BIN_SCHEMA = (
    "struct<column_name: string, bin_no: int, row_count: bigint, lower_bound: double, "
    "upper_bound: double>"
)


class ScanReport(NamedTuple):
    """Counts of files opened, rows scanned after data skipping, and rows returned by a query."""

    files_opened: int
    rows_examined: int
    rows_returned: int


def analyze_columns(
    spark: SparkSession,
    table: str,
    bins: int = DEFAULT_BINS,
    columns: Sequence[str] | None = None,
) -> None:
    """Compute a table's row count and equi-height histograms, and store them in the catalog.

    Defaults to all numeric and date columns. The table is scanned twice and is not modified.
    The optimizer uses the statistics if ``spark.sql.cbo.enabled`` is set, as in ``build_session``.
    """
    if bins < 2:
        raise ValueError("A histogram has at least two bins.")
    columns_sql = ", ".join(
        map(_quote_column, columns or _get_histogram_columns(spark, table))
    )
    settings = {
        "spark.sql.statistics.histogram.enabled": "true",
        "spark.sql.statistics.histogram.numBins": bins,
        "spark.sql.statistics.percentile.accuracy": max(10_000, 10 * bins),
    }
    columns_clause = f"FOR COLUMNS {columns_sql}" if columns_sql else ""
    with temporary_settings(spark, settings):
        spark.sql(
            f"ANALYZE TABLE {_validate_table_name(table)} COMPUTE STATISTICS {columns_clause}"
        )


def read_histograms(spark: SparkSession, table: str) -> DataFrame:
    """Read a table's histogram bins from the catalog without scanning its data.

    Returns ``column_name``, a 1-based ``bin_no``, the table's ``row_count``, ``lower_bound`` and
    ``upper_bound``. Dates are given as days since the Unix epoch. A frequent value may span
    several bins. A column with no non-null values has no bins.
    """
    details = dict(
        row[:2]
        for row in spark.sql(
            f"DESCRIBE EXTENDED {_validate_table_name(table)}"
        ).collect()
    )
    count_match = re.search(r"(\d+) rows", details.get("Statistics", ""))
    bins = []
    for name in _get_histogram_columns(spark, table) if count_match else ():
        stats_df = spark.sql(
            f"DESCRIBE EXTENDED {_validate_table_name(table)} {_quote_column(name)}"
        )
        bin_lines = (
            text for label, text in stats_df.collect() if label.startswith("bin_")
        )
        for bin_no, line in enumerate(bin_lines, start=1):
            lower, upper = map(float, _BOUNDS_PATTERN.match(line).groups())
            bin_info = {
                "column_name": name,
                "bin_no": bin_no,
                "row_count": int(count_match[1]),
            }
            bins.append(bin_info | {"lower_bound": lower, "upper_bound": upper})
    return spark.range(1).select(F.inline(constant(bins, f"array<{_BIN_SCHEMA}>")))


def estimate_row_count(df: DataFrame) -> int | None:
    """Return the optimizer's row count estimate, or ``None`` if the tables aren't analyzed."""
    with temporary_settings(df.sparkSession, {"spark.sql.cbo.enabled": "true"}):
        estimate = (
            df.select("*")._jdf.queryExecution().optimizedPlan().stats().rowCount()
        )
    return int(estimate.get()) if estimate.isDefined() else None


def collect_scan_metrics(df: DataFrame) -> ScanReport:
    """Execute a query that only scans and filters files, and return its scan metrics."""
    execution = df.select(F.lit(1))._jdf.queryExecution()
    rows_returned = execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]

    def sum_metric(name: str) -> int:
        return sum(scan.apply(name).value() for scan in metrics if scan.contains(name))

    return ScanReport(
        sum_metric("numFiles"), sum_metric("numOutputRows"), rows_returned
    )


def _get_histogram_columns(spark: SparkSession, table: str) -> list[str]:
    fields = spark.table(_validate_table_name(table)).schema
    return [
        field.name
        for field in fields
        if isinstance(field.dataType, NumericType | DateType)
    ]


def _validate_table_name(table: str) -> str:
    return ".".join(map(plain_name, table.split(".")))


def _quote_column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
