WITH pointers AS $ledger_pointers,
doomed AS (
    SELECT old_ledger_id AS id FROM move_requests WHERE operation = 1
    UNION
    SELECT ledger_id FROM $split_key_lists JOIN move_requests USING (request_id) WHERE operation = 1
),
deleted AS (
    SELECT table_name, row_key, sum(repeats)::BIGINT AS row_count
    FROM pointers JOIN doomed ON parent_key = id
    WHERE parent_table = 'ledgers' AND table_name <> 'ledgers'
    GROUP BY ALL
    UNION ALL
    SELECT 'ledgers', ledger_id, 1 FROM ledgers JOIN doomed ON ledger_id = id
),
remaining AS (SELECT * FROM pointers ANTI JOIN deleted USING (table_name, row_key))
SELECT table_name, 'deleted' AS action, row_key, row_count FROM deleted
UNION ALL
SELECT table_name, 'nulled', row_key, repeats FROM remaining JOIN doomed ON parent_key = id WHERE table_name = 'ledgers'
UNION ALL
SELECT table_name, 'dangling', row_key, repeats
FROM remaining
WHERE parent_table = 'run_log' AND parent_key IN (SELECT row_key FROM deleted WHERE table_name = 'run_log')
