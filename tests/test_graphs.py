"""Test graph traversals against a reference breadth-first search on varied topologies."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.jobs.graphs import build_graph_tables, classify_maps
from millrace.operators.graphs.reach import label_components
from millrace.session import temporary_settings
from millrace.sizing import EDGES_PER_TASK
from tests.support import make_df, collect_rows

SEVEN_BRIDGES = ["AB", "AB", "AC", "AC", "AD", "BD", "CD"]


def random_walk(seed: int, nodes: int, steps: int, closed: bool) -> list[tuple]:
    rng = random.Random(seed)
    walk = [rng.choice(["hub", f"n{rng.randrange(nodes)}"]) for _ in range(steps)]
    return list(pairwise(walk + walk[:1] if closed else [*walk, "end"]))


def ring(prefix: str, size: int) -> list[tuple]:
    return [(f"{prefix}{n}", f"{prefix}{(n + 1) % size}") for n in range(size)]


GRAPH_CASES = [
    SEVEN_BRIDGES,
    ring("n", 60)[:-1],
    ring("n", 45),
    ring("a", 20) + ring("b", 21),
    ring("a", 20) + ring("b", 9)[:-1],
    random_walk(1, nodes=12, steps=80, closed=True),
    random_walk(2, nodes=40, steps=70, closed=False),
    [("only", "only")] * 15,
    [("x", "y")] * 17,
]


@pytest.fixture(
    params=[EDGES_PER_TASK.default, 12], ids=["large blocks", "small blocks"]
)
def any_map_size(request, spark):
    with temporary_settings(spark, {EDGES_PER_TASK.setting: request.param}):
        yield


def make_bridge_rows(graphs) -> list[tuple]:
    rows = [
        (map_id, *endpoints)
        for map_id, edges in enumerate(graphs)
        for endpoints in edges
    ]
    random.Random(0).shuffle(rows)
    return [(bridge_id - 5, *row) for bridge_id, row in enumerate(rows)]


def compute_hop_distances(start, edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def count_degrees(edges) -> Counter:
    return Counter(node for endpoints in edges for node in endpoints)


def assert_euler_walk(steps, edges: dict):
    """Assert that ``steps`` is an Euler walk of ``edges``, or is empty if none exists.

    Each step is a ``(step_no, bridge_id, from, to)`` tuple.
    """
    degrees = count_degrees(edges.values())
    is_connected = len(
        compute_hop_distances(next(iter(degrees)), edges.values())
    ) == len(degrees)
    if not is_connected or sum(degree % 2 for degree in degrees.values()) > 2:
        assert not steps
        return
    steps = sorted(steps)
    assert [step[0] for step in steps] == list(range(1, len(edges) + 1))
    assert {step[1]: sorted(step[2:]) for step in steps} == {
        bridge_id: sorted(endpoints) for bridge_id, endpoints in edges.items()
    }
    assert all(step[3] == next_step[2] for step, next_step in pairwise(steps))


def assert_euler_walks(result_df, bridge_rows):
    graphs = defaultdict(dict)
    walks = defaultdict(list)
    for bridge_id, map_id, *endpoints in bridge_rows:
        if None not in endpoints:
            graphs[map_id][bridge_id] = endpoints
    for bridge_id, map_id, step_no, *endpoints in result_df.collect():
        walks[map_id].append((step_no, bridge_id, *endpoints))
    assert walks.keys() <= graphs.keys()
    for map_id, edges in graphs.items():
        assert_euler_walk(walks[map_id], edges)


def test_graph_tables_keep_parallel_edges_and_quarantine_invalid_rows(spark, tmp_path):
    bridges_df = make_df(
        spark, "bridges", [(1, 1, "B", "A"), (2, 1, "A", "B"), (3, 1, "C", None)]
    )
    build_graph_tables(
        bridges_df, make_df(spark, "landmasses", [(1, "A")] * 2), str(tmp_path)
    )
    tables = {
        path.name: collect_rows(spark.read.parquet(str(path)))
        for path in tmp_path.iterdir()
    }
    assert tables == {
        "nodes": [(1, "A", 2, True), (1, "B", 2, False)],
        "edges": [(1, 1, "A", "B"), (2, 1, "A", "B")],
        "quarantine": [(3, 1, "C", None)],
    }


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=14)
)
def test_labels_connected_components_within_block(edges):
    labels = label_components(*np.array(edges).T, count=10)
    assert labels.tolist() == [
        min(compute_hop_distances(node, edges)) for node in range(10)
    ]
