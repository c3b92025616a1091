"""DuckDB SQL for reachability in the move graph."""

HOP_COUNTS = """
WITH RECURSIVE reached(node_id, hops) USING KEY (node_id) AS (
    SELECT DISTINCT dst, 0 FROM moves WHERE tile = 'S' AND dst IS NOT NULL
    UNION ALL
    SELECT DISTINCT dst, hops + 1
    FROM reached JOIN moves ON src = node_id
    WHERE tile IN ('o', 'S', 'T') AND dst NOT IN (SELECT node_id FROM recurring.reached)
)
SELECT node_id, hops FROM reached
"""
