WITH RECURSIVE pointers AS $ledger_pointers,
gone AS (
    SELECT 'ledgers' AS parent_table, old_ledger_id AS parent_key FROM move_requests WHERE operation = 1
    UNION
    SELECT table_name, row_key FROM gone JOIN pointers USING (parent_table, parent_key)
)
SELECT table_name, row_key, if(table_name = 'sheet_rows', sum(repeats), 1)::BIGINT AS row_count
FROM pointers SEMI JOIN gone USING (parent_table, parent_key)
GROUP BY table_name, row_key
UNION
SELECT 'ledgers', ledger_id, 1 FROM ledgers SEMI JOIN move_requests ON operation = 1 AND old_ledger_id = ledger_id
