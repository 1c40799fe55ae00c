WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ledger_id, date_id, lot_order ORDER BY batch_id, version_id) AS place
    FROM income_history
)
SELECT v.version_id, p.version_id AS previous_version_id, ledger_id, date_id, lot_order, v.place::INT AS revision_no,
       concat_ws(',', if(v.income_usd IS DISTINCT FROM p.income_usd, 'income_usd', NULL),
                      if(v.exchange_date_id IS DISTINCT FROM p.exchange_date_id, 'exchange_date_id', NULL),
                      if(v.exchange_value IS DISTINCT FROM p.exchange_value, 'exchange_value', NULL),
                      if(v.exchange_rate IS DISTINCT FROM p.exchange_rate, 'exchange_rate', NULL)) AS changed_fields,
       (v.income_usd - p.income_usd)::DECIMAL(29,4) AS usd_change,
       ifnull(p.end_batch_id < v.batch_id, false) AS after_pause
FROM numbered v JOIN numbered p USING (ledger_id, date_id, lot_order)
WHERE v.place = p.place + 1
