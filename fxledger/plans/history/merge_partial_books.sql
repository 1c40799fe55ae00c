WITH lots AS (
    SELECT *, [income_usd, exchange_date_id, exchange_value, exchange_rate] AS content FROM $latest_book_lots
),
open_versions AS (
    SELECT *, [income_usd, exchange_date_id, exchange_value, exchange_rate] AS content
    FROM income_history
    WHERE end_batch_id IS NULL
),
unchanged AS (SELECT * FROM lots SEMI JOIN open_versions USING (ledger_id, date_id, lot_order, content)),
bounds AS (SELECT ledger_id, min(date_id) AS first_id, max(date_id) AS last_id FROM lots GROUP BY ledger_id),
closed AS (
    SELECT version_id
    FROM open_versions JOIN bounds USING (ledger_id) ANTI JOIN unchanged USING (ledger_id, date_id, lot_order)
    WHERE date_id BETWEEN first_id AND last_id
)
SELECT ledger_id, date_id, lot_order, batch_id, is_new, income_usd, exchange_date_id, exchange_value, exchange_rate
FROM (
    SELECT *, false AS is_new FROM open_versions ANTI JOIN closed USING (version_id)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM lots ANTI JOIN unchanged USING (row_id)
)
