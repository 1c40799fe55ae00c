WITH moves AS (SELECT * FROM $latest_moves WHERE operation = 2),
counted AS (
    SELECT old_ledger_id, new_ledger_id, table_name, sum(repeats)::BIGINT AS row_count
    FROM moves JOIN $ledger_pointers ON parent_table = 'ledgers' AND parent_key = old_ledger_id
    GROUP BY ALL
)
SELECT old_ledger_id, new_ledger_id, table_name,
       if(new_ledger_id NOT IN (SELECT ledger_id FROM ledgers)
          OR (table_name = 'income_history' AND old_ledger_id IN $colliding_ledgers), 'skipped', 'moved') AS action,
       row_count
FROM counted
