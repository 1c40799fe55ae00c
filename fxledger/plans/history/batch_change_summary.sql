WITH touched AS (
    SELECT DISTINCT ledger_id, date_id, lot_order, unnest([batch_id, end_batch_id]) AS batch FROM income_history
),
effects AS (
    SELECT ledger_id, batch, bool_or(batch_id = batch) AS opened,
           bool_or(end_batch_id IS NOT DISTINCT FROM batch) AS closed, bool_or(batch_id < batch) AS known,
           sum(if(batch_id = batch, income_usd, 0) - if(end_batch_id = batch, income_usd, 0)) AS usd
    FROM touched JOIN income_history USING (ledger_id, date_id, lot_order)
    WHERE batch IS NOT NULL
    GROUP BY ledger_id, date_id, lot_order, batch
)
SELECT ledger_id, batch AS batch_id, count(*) FILTER (opened AND NOT closed AND NOT known) AS added,
       count(*) FILTER (opened AND closed) AS changed, count(*) FILTER (closed AND NOT opened) AS removed,
       count(*) FILTER (opened AND NOT closed AND known) AS returned, coalesce(sum(usd), 0)::DECIMAL(29,4) AS usd_change
FROM effects
GROUP BY ledger_id, batch
