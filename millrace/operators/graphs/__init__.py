"""Operators on collections of undirected multigraphs, each identified by a ``map_id``.

``bridges`` is the edge table, with ``bridge_id``, ``map_id`` and the endpoints ``src`` and ``dst``.
``landmasses`` is the node table, with ``map_id`` and ``landmass``, and is needed only for isolated
nodes. Identifiers are matched exactly, and rows with a null identifier are ignored.

Traversals are iterative. Tasks process bounded blocks of edges locally, and Spark shuffles the
results between blocks until they converge.
"""
