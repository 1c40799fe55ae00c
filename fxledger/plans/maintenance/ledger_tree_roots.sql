WITH links AS (SELECT ledger_id AS node, parent_id AS parent FROM ledgers)
SELECT node AS ledger_id, if(endless, NULL, top) AS root_id, if(endless, NULL, visited - 1) AS depth,
       if(endless, if(ahead = node, 'in_ring', 'below_ring'), if(ahead IS NULL, 'rooted', 'broken')) AS status
FROM $walk_ends
