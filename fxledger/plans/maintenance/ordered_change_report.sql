WITH pointers AS (SELECT * FROM $ledger_pointers WHERE table_name IN ('ledgers', 'income_history', 'run_log')),
requests AS (
    SELECT * FROM move_requests WHERE operation = 1 OR (operation IN (2, 3) AND old_ledger_id <> new_ledger_id)
),
colliding AS (
    SELECT request_id
    FROM requests
    JOIN income_history own ON own.ledger_id = old_ledger_id
    JOIN income_history other
        ON other.ledger_id = new_ledger_id AND other.date_id = own.date_id AND other.lot_order = own.lot_order
),
moves AS (
    SELECT request_id, table_name, repeats, 1 AS level,
           if(new_ledger_id NOT IN (SELECT ledger_id FROM ledgers)
              OR (table_name = 'income_history' AND request_id IN (FROM colliding)), 'skip', 'move') AS action
    FROM requests JOIN pointers ON parent_table = 'ledgers' AND parent_key = old_ledger_id
    WHERE operation IN (2, 3)
),
targets AS (
    SELECT request_id AS origin, old_ledger_id AS target_id,
           if(operation = 1, NULL, ifnull(list(DISTINCT table_name) FILTER (action = 'skip'), [])) AS open_tables
    FROM requests LEFT JOIN moves USING (request_id)
    WHERE operation IN (1, 3)
    GROUP BY request_id, operation, old_ledger_id
),
steps AS (
    SELECT * FROM moves
    UNION ALL SELECT origin, table_name, repeats, level, 'delete' FROM $rows_below_targets
    UNION ALL SELECT origin, 'ledgers', 1, 0, 'delete' FROM targets JOIN ledgers ON ledger_id = target_id
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY action = 'delete', level DESC, table_name))::INT AS step,
       action, level, table_name, sum(repeats)::BIGINT AS row_count
FROM steps
GROUP BY request_id, action, level, table_name
