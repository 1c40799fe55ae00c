WITH pointers AS $ledger_pointers,
targets AS (
    SELECT DISTINCT old_ledger_id AS origin, old_ledger_id AS target_id, NULL::VARCHAR[] AS open_tables
    FROM move_requests
    WHERE ifnull(operation, 0) NOT IN (1, 2, 3)
)
SELECT origin AS target_id, table_name, level, sum(repeats)::BIGINT AS row_count,
       min(row_key) AS min_key, max(row_key) AS max_key
FROM $rows_below_targets
GROUP BY ALL
