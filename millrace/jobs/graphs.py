"""Jobs that write cleaned multigraph tables and their Euler report."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.operators.graphs import multigraph
from millrace.sources.tables import write_and_read_back


class GraphTables(NamedTuple):
    """Distinct nodes, valid edges, and the bridges rejected for a missing endpoint."""

    nodes: DataFrame
    edges: DataFrame
    rejected: DataFrame


def build_graph_tables(
    bridges: DataFrame, landmasses: DataFrame, output: str
) -> GraphTables:
    """Write ``nodes``, ``edges`` and ``quarantine`` to a new folder, and read them back."""
    return GraphTables(
        write_and_read_back(
            multigraph.node_degrees(bridges, landmasses), f"{output}/nodes"
        ),
        write_and_read_back(multigraph.undirected_edges(bridges), f"{output}/edges"),
        write_and_read_back(
            multigraph.rejected_bridges(bridges), f"{output}/quarantine"
        ),
    )


def classify_maps(bridges: DataFrame, landmasses: DataFrame, output: str) -> DataFrame:
    """Write node degrees to ``degrees`` in a new folder, and return each map's classification."""
    degrees = write_and_read_back(
        multigraph.node_degrees(bridges, landmasses), f"{output}/degrees"
    )
    return multigraph.classify_by_parity(degrees).drop("max_degree")
