WITH lots AS (SELECT *, $values_in_cents AS content FROM $latest_book_lots),
open_versions AS (SELECT *, $values_in_cents AS content FROM income_history WHERE end_batch_id IS NULL),
differing AS (SELECT * FROM lots ANTI JOIN open_versions USING (ledger_id, date_id, lot_order, content)),
actions AS (
    SELECT 'insert_new' AS action, * FROM differing ANTI JOIN open_versions USING (ledger_id, date_id, lot_order)
    UNION ALL BY NAME
    SELECT 'insert_changed' AS action, * FROM differing SEMI JOIN open_versions USING (ledger_id, date_id, lot_order)
    UNION ALL BY NAME
    SELECT 'close_changed' AS action, * FROM open_versions SEMI JOIN differing USING (ledger_id, date_id, lot_order)
    UNION ALL BY NAME
    SELECT 'close_deleted' AS action, * FROM open_versions ANTI JOIN lots USING (ledger_id, date_id, lot_order)
)
SELECT action, ledger_id, date_id, lot_order, version_id, book.batch_id,
       income_usd, exchange_date_id, exchange_value, exchange_rate
FROM actions JOIN (SELECT DISTINCT ledger_id, batch_id FROM lots) book USING (ledger_id)
