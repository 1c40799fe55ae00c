-- For each node of "links", the last node of its upward walk before a parent is null, unknown or seen again.
WITH RECURSIVE walks AS (
    SELECT node, node AS top, parent AS ahead, [node] AS seen FROM links
    UNION ALL
    SELECT w.node, l.node, l.parent, list_append(seen, l.node)
    FROM walks w JOIN links l ON l.node = w.ahead
    WHERE NOT list_contains(seen, l.node)
)
SELECT node, top, ahead, len(seen)::INT AS visited, ifnull(list_contains(seen, ahead), false) AS endless
FROM walks
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY node)
