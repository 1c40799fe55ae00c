-- Every reference that leads towards a ledger; "repeats" counts rows that are equal in key and reference.
SELECT table_name, row_key, parent_table, parent_key, count(*) AS repeats
FROM (
    SELECT 'ledgers' AS table_name, ledger_id AS row_key, 'ledgers' AS parent_table, parent_id AS parent_key
    FROM ledgers
    UNION ALL SELECT 'income_book', row_id, 'ledgers', ledger_id FROM income_book
    UNION ALL SELECT 'income_history', version_id, 'ledgers', ledger_id FROM income_history
    UNION ALL SELECT 'sheet_rows', sheet_id, 'ledgers', ledger_id FROM sheet_rows
    UNION ALL SELECT 'workbook_files', file_id, 'ledgers', ledger_id FROM workbook_files
    UNION ALL SELECT 'run_log', log_id, 'ledgers', ledger_id FROM run_log
    UNION ALL SELECT 'run_log', log_id, 'run_log', parent_id FROM run_log
)
WHERE parent_key IS NOT NULL
GROUP BY ALL
