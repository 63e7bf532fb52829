"""Connected components of an edge table, using the same algorithm at any scale.

Each iteration runs a small-star and a large-star step (Kiveris et al., 2014), so even a long chain
needs only logarithmically many iterations. The small-star step is a combiner: it contracts the
components within a bounded chunk of edges. A high-degree node keeps one outgoing edge per chunk,
and as a parent it is only ever aggregated or looked up, so no task receives all of its edges.
Iteration ends on convergence, or with a final contraction once the remaining edges fit one chunk.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup_join
from millrace.scratch import measured, materialize_with_metrics
from millrace.sizing import EDGES_PER_TASK, known_sizes, row_count

# Pickle the combiner by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_component_roots(edges: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(node, root)`` for edges ``(u, v)``, where the root is the smallest reachable node.

    Roots have no row of their own. The ``graph_keys`` columns identify separate graphs.
    """
    keys = [*graph_keys, "node"]
    non_loop_edges = edges.filter(F.col("u") != F.col("v"))
    pointers = non_loop_edges.select(*graph_keys, "u", "v").toDF(*keys, "parent")
    if edges not in known_sizes:
        pointers = edges = measured(contract_pointers(pointers))
    edge_count = row_count(edges)
    while edge_count > EDGES_PER_TASK.of(edges.sparkSession):
        pointers = measured(
            contract_pointers(contract_pointers(pointers).repartition(*keys))
        )
        nodes, metrics = materialize_with_metrics(
            _get_min_parents(pointers, graph_keys), unsettled=F.count_if("unsettled")
        )
        if not metrics["unsettled"]:
            return nodes.select(*keys, "root")
        edge_count = row_count(pointers)
        parent_roots = nodes.select(*graph_keys, F.col("node").alias("parent"), "root")
        pointers = lookup_join(
            pointers, parent_roots, [*graph_keys, "parent"], "left"
        ).select(*keys, F.coalesce("root", "parent").alias("parent"))
    return measured(contract_pointers(pointers.coalesce(1)).toDF(*keys, "root"))


def label_components(u: np.ndarray, v: np.ndarray, count: int) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node index in its connected component."""
    labels = np.arange(count)
    while len(u):
        np.minimum.at(labels, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_crossing = labels[u] != labels[v]
        u = labels[u[is_crossing]]
        v = labels[v[is_crossing]]
    return labels


def index_endpoints(edges: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of ``(*graph_keys, u, v)`` and each endpoint's node index."""
    *graph_keys, u, v = edges.columns
    endpoints = pa.concat_tables(
        pa.table([*graph_keys, endpoint], edges.column_names[:-1])
        for endpoint in (u, v)
    )
    node_indices = np.zeros(len(endpoints), np.int64)
    for column in endpoints.columns:
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_indices, node_indices = np.unique(
            node_indices * (len(endpoints) + 1) + ranks, True, True
        )
    return (
        endpoints.take(first_indices),
        node_indices[: len(edges)],
        node_indices[len(edges) :],
    )


def contract_pointers(pointers: DataFrame) -> DataFrame:
    """Point each node of ``(*graph_keys, node, parent)`` to the smallest reachable in its chunk.

    Rows are sorted to make chunking deterministic. A task retried after executor loss may receive
    its rows in a different order, and the next stage can read output from both attempts. If their
    chunks differed, that mixed output could be missing edges.
    """
    chunk_size = EDGES_PER_TASK.of(pointers.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_overlapping_chunks(batches, chunk_size):
            nodes, u, v = index_endpoints(chunk)
            labels = label_components(u, v, len(nodes))
            non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
            columns = [
                *nodes.take(non_roots).columns,
                nodes["node"].take(labels[non_roots]),
            ]
            yield from pa.table(columns, schema=chunk.schema).to_batches()

    sorted_pointers = pointers.sortWithinPartitions(*pointers.columns)
    return sorted_pointers.mapInArrow(contract_partition, pointers.schema)


def prune_to_local_forests(edges: DataFrame) -> DataFrame:
    """Reduce each chunk of ``(u, v, link_id)`` to its minimum spanning forest by ``link_id``."""
    chunk_size = EDGES_PER_TASK.of(edges.sparkSession)

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_overlapping_chunks(batches, chunk_size):
            chunk = chunk.sort_by("link_id")
            nodes, u, v = index_endpoints(chunk.select(["u", "v"]))
            yield from chunk.filter(
                _minimum_spanning_forest_mask(u, v, len(nodes))
            ).to_batches()

    return edges.mapInArrow(prune_partition, edges.schema)


def _minimum_spanning_forest_mask(
    u: np.ndarray, v: np.ndarray, count: int
) -> np.ndarray:
    in_forest = np.zeros(len(u), bool)
    edge_indices = np.flatnonzero(u != v)
    u, v = u[edge_indices], v[edge_indices]
    while len(edge_indices):
        min_edges = np.unique(np.column_stack([u, v]), return_index=True)[1] // 2
        in_forest[edge_indices[min_edges]] = True
        labels = label_components(u[min_edges], v[min_edges], count)
        is_crossing = labels[u] != labels[v]
        u = labels[u[is_crossing]]
        v = labels[v[is_crossing]]
        edge_indices = edge_indices[is_crossing]
    return in_forest


def _iter_overlapping_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield chunks overlapping by one row, so a node's parents stay connected across chunks."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) > chunk_size + 1:
            yield buffer.slice(0, chunk_size + 1)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer


def _get_min_parents(pointers: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each node's smallest parent; nodes with other parents or a child are ``unsettled``."""
    roles = F.array(
        F.struct("node", "parent"),
        F.struct(F.col("parent").alias("node"), F.lit(None).alias("parent")),
    )
    is_unsettled = (F.min("parent") != F.max("parent")) | F.bool_or(
        F.col("parent").isNull()
    )
    return (
        pointers.select(*graph_keys, F.inline(roles))
        .groupBy(*graph_keys, "node")
        .agg(F.min("parent").alias("root"), is_unsettled.alias("unsettled"))
        .filter(F.col("root").isNotNull())
    )
