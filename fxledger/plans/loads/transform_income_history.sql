WITH changes AS $stage_income_changes
SELECT h.version_id, false AS is_new, h.ledger_id, h.date_id, h.lot_order, h.batch_id,
       coalesce(h.end_batch_id, c.batch_id) AS end_batch_id,
       h.income_usd, h.exchange_date_id, h.exchange_value, h.exchange_rate
FROM income_history h LEFT JOIN changes c ON c.version_id = h.version_id
UNION ALL
SELECT row_number() OVER (ORDER BY ledger_id, date_id, lot_order)
           + (SELECT coalesce(max(version_id), 0) FROM income_history),
       true, ledger_id, date_id, lot_order, batch_id, NULL, income_usd, exchange_date_id, exchange_value, exchange_rate
FROM changes
WHERE version_id IS NULL
