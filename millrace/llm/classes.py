"""Shared near-duplicate helpers: merge exact duplicates into nodes and label connected components.

Rows are compared by their content ``digest``. The ``id`` column is only a label, so it may be null
or non-unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup_join
from millrace.scratch import materialize, measured
from millrace.sizing import broadcast_if_small


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Materialize one row per ``digest`` with its ``copies`` count, minimum ``id`` and ``node`` id.

    All other columns must be determined by the digest. Duplicates are merged before the shuffle.
    """
    other_aggs = [
        F.first(name).alias(name) for name in df.columns if name not in ("id", "digest")
    ]
    copy_count = F.count("*").alias("copies")
    deduplicated = df.groupBy("digest").agg(
        F.min("id").alias("id"), copy_count, *other_aggs
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root``. A node missing from ``roots`` is its own root."""
    joined = nodes.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes that have exact or near duplicates, with their ``root`` and ``component_id``."""
    nodes_with_root = with_root(nodes, roots)
    component_ids = measured(
        nodes_with_root.groupBy("root")
        .agg(F.min("id").alias("component_id"), F.sum("copies").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    return lookup_join(nodes_with_root, component_ids, ["root"])
