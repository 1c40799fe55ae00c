WITH links AS (SELECT old_ledger_id AS node, new_ledger_id AS parent FROM $latest_moves WHERE operation = 3)
SELECT node AS old_ledger_id, if(endless, NULL, ahead) AS final_ledger_id, if(endless, NULL, visited) AS hops,
       CASE WHEN endless THEN 'ring' WHEN ledger_id IS NULL THEN 'missing' ELSE 'resolved' END AS status
FROM $walk_ends LEFT JOIN ledgers ON ledger_id = ahead
