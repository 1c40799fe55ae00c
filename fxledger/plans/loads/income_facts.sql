-- The fact table without its arbitrary ids.
WITH valued AS (SELECT * FROM $stored_values WHERE end_batch_id IS NULL)
SELECT version_id, 'income' AS kind, ledger_id, date_id, batch_id, income::DECIMAL(19,4) AS income_value FROM valued
UNION ALL
SELECT version_id, 'fx_gain', ledger_id, date_id, batch_id, gain::DECIMAL(19,4) FROM valued WHERE gain > 0
