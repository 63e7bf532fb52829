"""DuckDB reference SQL for the graph queries."""

_GRAPH_CTE = """
WITH RECURSIVE edges AS (
    SELECT bridge_id, map_id, least(src, dst) AS u, greatest(src, dst) AS v
    FROM bridges WHERE src IS NOT NULL AND dst IS NOT NULL
), ends AS (
    SELECT map_id, u AS landmass, v AS other FROM edges UNION ALL SELECT map_id, v, u FROM edges
), declared AS (
    SELECT DISTINCT map_id, landmass FROM landmasses WHERE landmass IS NOT NULL
), nodes AS (
    SELECT map_id, landmass, count(other) AS degree, count(other) % 2 = 1 AS is_odd
    FROM (FROM declared UNION SELECT map_id, landmass FROM ends)
    LEFT JOIN ends USING (map_id, landmass) GROUP BY 1, 2
)"""

_COMPONENTS_CTE = f"""{_GRAPH_CTE}, reached AS (
    SELECT map_id, landmass, landmass AS origin FROM nodes
    UNION
    SELECT map_id, other, origin
    FROM reached JOIN ends USING (map_id, landmass) WHERE origin < other
), labelled AS (
    SELECT map_id, landmass, min(origin) AS component FROM reached GROUP BY 1, 2
)"""

_EULER_CLASS_EXPR = (
    "CASE odd_count WHEN 0 THEN 'circuit' WHEN 2 THEN 'path' ELSE 'neither' END"
)

MULTIGRAPH_BUILD = f"""{_GRAPH_CTE}
SELECT map_id,
       (SELECT count(*) FROM nodes WHERE map_id = m.map_id) AS node_count,
       (SELECT count(*) FROM nodes ANTI JOIN declared USING (map_id, landmass)
        WHERE map_id = m.map_id) AS undeclared_count,
       (SELECT count(*) FROM nodes WHERE map_id = m.map_id AND degree = 0) AS isolated_count,
       (SELECT count(*) FROM edges WHERE map_id = m.map_id) AS bridge_count,
       (SELECT count(*) FROM edges WHERE map_id = m.map_id AND u = v) AS loop_count,
       (SELECT count(DISTINCT (u, v)) FROM edges WHERE map_id = m.map_id) AS pair_count,
       (SELECT count(*) FROM bridges WHERE map_id = m.map_id AND (src IS NULL OR dst IS NULL))
         AS rejected_count
FROM (SELECT map_id FROM landmasses UNION SELECT map_id FROM bridges) m
"""

NODE_DEGREES = f"{_GRAPH_CTE} FROM nodes"

ODD_DEGREE_NODES = (
    f"{_GRAPH_CTE} SELECT map_id, landmass, degree FROM nodes WHERE is_odd"
)

KEYED_EDGES = f"""{_GRAPH_CTE}
SELECT *, row_number() OVER (PARTITION BY map_id, u, v ORDER BY bridge_id) - 1 AS edge_key
FROM edges
"""

EDGE_LABELS = f"""{_GRAPH_CTE}
SELECT map_id, u, v, count(*) AS bridge_count, 'Bridge ' || max(place) AS edge_label
FROM (
    SELECT *, row_number() OVER (PARTITION BY map_id ORDER BY u, v, bridge_id) AS place FROM edges
) GROUP BY 1, 2, 3
"""

EULER_CLASSIFICATION = f"""{_GRAPH_CTE}
SELECT map_id, count(*) AS node_count, (sum(degree) // 2)::BIGINT AS bridge_count,
       count(*) FILTER (is_odd) AS odd_count, {_EULER_CLASS_EXPR} AS verdict
FROM nodes GROUP BY map_id
"""

PARITY_OF_BRIDGES = f"""{_GRAPH_CTE}
SELECT map_id, (sum(degree) // 2)::BIGINT AS bridge_count, count(*) FILTER (is_odd) AS odd_count,
       max(degree) AS max_degree, {_EULER_CLASS_EXPR} AS verdict
FROM nodes WHERE degree > 0 GROUP BY map_id
"""

CONNECTED_COMPONENTS = f"""{_COMPONENTS_CTE}
SELECT *, count(*) OVER (PARTITION BY map_id, component) AS component_size FROM labelled
"""

EULER_CONNECTED_VERDICT = f"""{_COMPONENTS_CTE}
SELECT map_id, count(*) AS component_count, sum(odd)::BIGINT AS odd_count,
       {_EULER_CLASS_EXPR} AS parity_verdict, if(count(*) = 1, parity_verdict, 'neither') AS verdict,
       sum(greatest(odd // 2, 1))::BIGINT AS walks_needed
FROM (
    SELECT map_id, count(*) FILTER (is_odd) AS odd
    FROM labelled JOIN nodes USING (map_id, landmass) WHERE degree > 0 GROUP BY map_id, component
) GROUP BY map_id
"""

HOP_DISTANCES = f"""{_GRAPH_CTE}, starts AS (
    SELECT map_id, first(landmass ORDER BY degree DESC, landmass) AS start_landmass
    FROM nodes GROUP BY map_id
), reached(map_id, landmass, hops) USING KEY (map_id, landmass) AS (
    SELECT map_id, start_landmass, 0::BIGINT FROM starts
    UNION
    SELECT DISTINCT ends.map_id, other, hops + 1
    FROM reached JOIN ends USING (map_id, landmass)
    WHERE NOT EXISTS (
        FROM recurring.reached seen WHERE seen.map_id = ends.map_id AND seen.landmass = other)
)
SELECT map_id, landmass, start_landmass, hops
FROM nodes JOIN starts USING (map_id) LEFT JOIN reached USING (map_id, landmass)
"""
