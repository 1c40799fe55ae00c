-- What merging the "candidates" does to each table.
WITH moves AS (
    SELECT * FROM candidates
    WHERE new_ledger_id IN (SELECT ledger_id FROM ledgers EXCEPT SELECT old_ledger_id FROM candidates)
),
counted AS (
    SELECT old_ledger_id, new_ledger_id, table_name, sum(repeats)::BIGINT AS row_count
    FROM moves JOIN $ledger_pointers ON parent_table = 'ledgers' AND parent_key = old_ledger_id
    WHERE table_name <> 'ledgers' OR row_key NOT IN (SELECT old_ledger_id FROM moves)
    GROUP BY ALL
)
SELECT old_ledger_id, new_ledger_id, table_name,
       if(table_name = 'income_history' AND old_ledger_id IN $colliding_ledgers, 'deleted', 'moved') AS action,
       row_count
FROM counted
UNION ALL
SELECT old_ledger_id, new_ledger_id, 'ledgers', 'deleted', 1 FROM moves JOIN ledgers ON ledger_id = old_ledger_id
