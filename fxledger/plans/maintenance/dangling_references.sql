WITH pointers AS (
    SELECT table_name, if(table_name = parent_table, 'parent_id', 'ledger_id') AS column_name,
           parent_table, parent_key, repeats
    FROM $ledger_pointers
    UNION ALL SELECT 'run_log', 'main_id', 'run_log', main_id, 1 FROM run_log
    UNION ALL SELECT 'income_book', 'batch_id', 'load_batches', batch_id, 1 FROM income_book
    UNION ALL SELECT 'income_history', 'batch_id', 'load_batches', batch_id, 1 FROM income_history
    UNION ALL SELECT 'income_history', 'end_batch_id', 'load_batches', end_batch_id, 1 FROM income_history
    UNION ALL SELECT 'daily_rates', 'batch_id', 'load_batches', batch_id, 1 FROM daily_rates
),
parents AS (
    SELECT 'ledgers' AS parent_table, ledger_id AS parent_key FROM ledgers
    UNION ALL SELECT 'run_log', log_id FROM run_log
    UNION ALL SELECT 'load_batches', batch_id FROM load_batches
)
SELECT table_name, column_name, parent_key AS missing_key, sum(repeats)::BIGINT AS row_count
FROM pointers ANTI JOIN parents USING (parent_table, parent_key)
WHERE parent_key IS NOT NULL
GROUP BY ALL
