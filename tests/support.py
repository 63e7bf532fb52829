"""Helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.scratch import new_folder
from millrace.sizing import EDGES_PER_TASK, ROWS_PER_TASK, SMALL_TABLE_BYTES
from millrace.sources.stored_table import StoredTable
from millrace.sources.tables import SCHEMAS, table_path


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table_name: str) -> Iterator[None]:
    """Abort a job after it writes a change to the named table but before it publishes it."""
    original_publish = StoredTable._publish

    def publish_or_stop(table: StoredTable, version) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise Stopped(table.path)
        original_publish(table, version)

    with patch.object(StoredTable, "_publish", publish_or_stop):
        yield


def large_scale_settings(
    rows_per_task: int, edges_per_task: int
) -> dict[str, str | int]:
    """Return settings that treat every table as large and disable automatic broadcast joins."""
    return {
        SMALL_TABLE_BYTES.setting: -1,
        ROWS_PER_TASK.setting: rows_per_task,
        EDGES_PER_TASK.setting: edges_per_task,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }


def write_file(directory: str | Path, schema: str, rows: Iterable[Sequence]) -> None:
    """Add one Parquet file to a directory. ``schema`` is DDL or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(directory.iterdir())):05}.parquet"
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), directory / file_name)


def add_rows(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Append a Parquet file to each named input table in ``data_dir`` and return the directory."""
    for name, rows in tables.items():
        write_file(table_path(data_dir, name), name, rows)
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a Parquet-backed DataFrame so the rows are read the same way as real input."""
    directory = new_folder(spark, "test-rows")
    write_file(directory, schema, rows)
    return spark.read.schema(SCHEMAS.get(schema, schema)).parquet(directory)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(df.select(*columns or df.columns).collect())


def collect_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dictionary. Values in ``key_col`` must be unique."""
    pairs = collect_rows(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def query_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query and return its rows as sorted tuples."""
    return table_rows(run_sql(sql, data_dir))


def table_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to sorted tuples."""
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(table_rows(actual), table_rows(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that sorted rows match, tolerating floating-point error from summation order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_written(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_written(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return count_written(execution.executedPlan())


def count_started_jobs(spark: SparkSession) -> int:
    """Return the number of Spark jobs the application has started so far."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def hadoop_only_path(spark: SparkSession, directory: Path) -> str:
    """Mount a local directory in ViewFs and return a path that only Hadoop readers can resolve."""
    mount_table = f"store{uuid.uuid4().hex}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./files"
    spark._jsc.hadoopConfiguration().set(config_key, directory.as_uri())
    return f"viewfs://{mount_table}/files"
