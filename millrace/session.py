"""Build a Spark session and temporarily override its settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let the cost-based optimizer use column statistics from analyzed tables.
    "spark.sql.cbo.enabled": "true",
    # Iterative and streaming jobs rerun the same plans; these settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults. The library also works with any other session.

    If ``master`` is omitted, the one passed to ``spark-submit`` is used. A local session defaults
    to one shuffle partition per core unless the partition count is already configured.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in local_settings(spark).items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults tuned for local mode, or an empty dict on a cluster."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(cores)} if is_local(spark) else {}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
