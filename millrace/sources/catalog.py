"""Manage named tables in the Spark catalog.

Tables are external, and each table version is stored in its own numbered directory. Dropping or
truncating a table is therefore a metadata-only operation: it is fast at any table size, active
readers are unaffected, and no files are deleted.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql_text import plain_name
from millrace.functions.values import constant
from millrace.sources.folders import Folder

MEMORY = "memory"

_TABLE_STATS_SCHEMA = (
    "struct<table_name: string, engine: string, table_rows: bigint, data_length: bigint, "
    "index_length: bigint>"
)


class Database:
    """A catalog database, created if it doesn't exist. Defaults to the current database."""

    def __init__(
        self, spark: SparkSession, name: str | None = None, location: str | None = None
    ):
        self.spark = spark
        self.name = plain_name(name or spark.catalog.currentDatabase())
        location_sql = (
            f"LOCATION {quote_sql_literal(Folder(spark, location).path)}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} {location_sql}")
        self.location = unquote(spark.catalog.getDatabase(self.name).locationUri)

    def qualified(self, table: str) -> str:
        return f"{self.name}.{plain_name(table)}"

    def read(self, table: str) -> DataFrame:
        """Read a table or view, whether file-backed or in memory."""
        name = (
            self._memory_view(table)
            if self._is_memory(table)
            else self.qualified(table)
        )
        return self.spark.table(name)

    def create_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.spark.table(self.qualified(view))

    def recreate(
        self, table: str, schema_ddl: str, file_format: str = "parquet"
    ) -> None:
        """Drop the table if it exists, and create it empty."""
        self.drop(table)
        self._create(
            table, f"({schema_ddl})", file_format, self._next_folder(table, file_format)
        )

    def recreate_like(self, table: str, source_table: str, file_format: str) -> None:
        """Drop the table if it exists, and create it empty with the schema of ``source_table``.

        The ``memory`` format creates a cached, session-scoped temporary view.
        """
        self.drop(table)
        if file_format == MEMORY:
            self.read(source_table).limit(0).createTempView(self._memory_view(table))
            return
        schema_clause = f"LIKE {self.qualified(source_table)}"
        self._create(
            table, schema_clause, file_format, self._next_folder(table, file_format)
        )

    def reattach(self, table: str, schema_ddl: str) -> None:
        """Re-register a table's latest version, for catalogs that don't persist across restarts."""
        version_dir = self._last_generation(table)
        if version_dir is None:
            raise FileNotFoundError(f"{self.location} holds no table {table}.")
        if not self.spark.catalog.tableExists(self.qualified(table)):
            table_path = f"{self.location}/{table}/{version_dir}"
            self._create(
                table, f"({schema_ddl})", version_dir.partition(".")[2], table_path
            )

    def drop(self, table: str) -> None:
        """Drop a table from the catalog. Managed tables are rejected to avoid deleting data."""
        name = self.qualified(table)
        self.spark.catalog.dropTempView(self._memory_view(table))
        if self.spark.catalog.tableExists(name):
            self._require_external(name)
            self.spark.sql(f"DROP TABLE {name}")

    def truncate(self, table: str) -> None:
        """Truncate a table, preserving its name, schema and format."""
        name = self.qualified(table)
        self._require_external(name)
        table_path = self._next_folder(table, self._details(name)["Provider"])
        self.spark.sql(
            f"ALTER TABLE {name} SET LOCATION {quote_sql_literal(table_path)}"
        )
        self.spark.catalog.refreshTable(name)

    def insert(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        target = self.read(table)
        if self._is_memory(table):
            target.unionByName(df).createOrReplaceTempView(self._memory_view(table))
            self.spark.sql(f"CACHE TABLE {self._memory_view(table)}")
        else:
            df.select(*target.columns).write.insertInto(self.qualified(table))

    def table_names(self) -> list[str]:
        """List the table names in the database, excluding views."""
        tables = self.spark.catalog.listTables(self.name)
        return [
            table.name for table in tables if table.tableType in ("MANAGED", "EXTERNAL")
        ]

    def footprint(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Refresh stored statistics and report sizes for the given tables (all by default).

        No supported format has separate index files, so ``index_length`` is always 0.
        """
        stats = list(
            map(self._analyze, self.table_names() if tables is None else tables)
        )
        report = self.spark.range(1).select(
            F.inline(constant(stats, f"array<{_TABLE_STATS_SCHEMA}>"))
        )
        return report.withColumn(
            "total_bytes", F.col("data_length") + F.col("index_length")
        )

    def _analyze(self, table: str) -> dict:
        if self._is_memory(table):
            # Caching the table makes its size available in the optimized plan's statistics.
            self.spark.sql(f"CACHE TABLE {self._memory_view(table)}")
            plan = self.read(table)._jdf.queryExecution().optimizedPlan()
            engine = MEMORY
            size = plan.stats().sizeInBytes()
            count = self.read(table).count()
        else:
            self.spark.sql(f"ANALYZE TABLE {self.qualified(table)} COMPUTE STATISTICS")
            details = self._details(self.qualified(table))
            engine, (size, _, count, _) = (
                details["Provider"],
                details["Statistics"].split(),
            )
        stats = {"table_rows": int(count), "data_length": int(size), "index_length": 0}
        return {"table_name": table, "engine": engine} | stats

    def _memory_view(self, table: str) -> str:
        # Temporary views aren't scoped to a database, so prefix them with the database name.
        return f"{self.name}__{plain_name(table)}"

    def _is_memory(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._memory_view(table))

    def _require_external(self, name: str) -> None:
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; drop it yourself if you mean to."
            )

    def _details(self, name: str) -> dict[str, str]:
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        return {row.col_name: row.data_type for row in metadata.collect()}

    def _create(
        self, table: str, schema_clause: str, file_format: str, table_path: str
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} {schema_clause} "
            f"USING {plain_name(file_format)} LOCATION {quote_sql_literal(table_path)}"
        )

    def _last_generation(self, table: str) -> str | None:
        return Folder(self.spark, f"{self.location}/{table}").last_name("[0-9]*.*")

    def _next_folder(self, table: str, file_format: str) -> str:
        version = int((self._last_generation(table) or "0").partition(".")[0]) + 1
        folder = Folder(
            self.spark, f"{self.location}/{table}/{version:08}.{file_format}"
        )
        folder.create()
        return folder.path


def quote_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
