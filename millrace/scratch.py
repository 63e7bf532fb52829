"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.session import is_local, temporary_settings
from millrace.sizing import TableSize, is_small, known_sizes, estimate_row_bytes
from millrace.sources.folders import TemporaryFolder
from millrace.sources.tables import write_and_read_back

CHECKPOINT_DIR = "spark.checkpoint.dir"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPORT_SECONDS = 30

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors; it must be configured unless in local mode."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="millrace-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table that lasts until the application exits, and read it back.

    Like a checkpoint, this survives executor loss and truncates the lineage. Unlike a checkpoint,
    it supports column pruning and provides an accurate size for join planning. Upstream shuffle
    files are released as soon as the write completes.
    """
    folder = TemporaryFolder(rows.sparkSession, shared_root(rows.sparkSession))
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(folder.remove)
    with temporary_settings(rows.sparkSession, {_RELEASE_SHUFFLES: "true"}):
        return write_and_read_back(rows, f"{folder.path}/rows", compression)


def measured(rows: DataFrame) -> DataFrame:
    """Materialize rows and cache their size, so row counts and broadcast checks need no job."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows, cache their size and return them with metrics observed during the write."""
    size_metrics = {
        "_rows": F.count("*"),
        "_bytes": F.zeroifnull(F.sum(estimate_row_bytes(rows))),
    }
    metric_exprs = [
        expr.alias(name) for name, expr in (size_metrics | aggregates).items()
    ]
    observation = Observation()
    materialized = materialize(rows.observe(observation, *metric_exprs))
    metrics = _reported(observation) or materialized.agg(*metric_exprs).first().asDict()
    known_sizes[materialized] = TableSize(*map(metrics.pop, size_metrics))
    return materialized, metrics


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame unless it is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def short_lived_results() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside a ``with`` block when the block exits.

    Yields a version of ``measured`` whose results are exempt from this cleanup.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield lambda rows: outer_context.run(measured, rows)


def _reported(observation: Observation) -> dict | None:
    """Return the observed metrics, or ``None`` on timeout: Spark may drop the event under load."""
    deadline = time.monotonic() + _REPORT_SECONDS
    future = observation._jo.future()
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.002)
    return observation.get
