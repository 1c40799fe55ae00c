WITH all_lots AS (SELECT *, $values_in_cents AS content FROM $stage_income_lots),
books AS (SELECT DISTINCT ledger_id, batch_id FROM all_lots),
open_versions AS (SELECT *, $values_in_cents AS content FROM income_history WHERE end_batch_id IS NULL),
confirmed AS (SELECT * FROM all_lots SEMI JOIN open_versions USING (ledger_id, date_id, lot_order, content)),
closures AS (
    SELECT ledger_id, date_id, lot_order, min(batch_id) AS closed_by
    FROM (SELECT ledger_id, date_id, lot_order FROM open_versions)
    JOIN books USING (ledger_id)
    ANTI JOIN confirmed USING (ledger_id, date_id, lot_order, batch_id)
    GROUP BY ALL
),
lots AS (
    SELECT * FROM all_lots ANTI JOIN open_versions USING (ledger_id, date_id, lot_order)
    UNION ALL
    SELECT all_lots.* FROM all_lots JOIN closures USING (ledger_id, date_id, lot_order) WHERE batch_id >= closed_by
)
SELECT version_id AS stored_version_id, ledger_id, date_id, lot_order, batch_id,
       ifnull(end_batch_id, closed_by) AS end_batch_id, income_usd, exchange_date_id, exchange_value, exchange_rate
FROM income_history LEFT JOIN closures USING (ledger_id, date_id, lot_order)
UNION ALL
SELECT NULL, * FROM $replayed_versions
