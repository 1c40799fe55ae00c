SELECT ledger_id, calendar_year, calendar_quarter, batch AS batch_id, sum(change)::DECIMAL(29,4) AS value_change,
       (sum(sum(change)) OVER so_far)::DECIMAL(29,4) AS income_value
FROM (SELECT *, unnest([batch_id, end_batch_id]) AS batch, unnest([worth, -worth]) AS change FROM $stored_values)
WHERE day IS NOT NULL AND batch IS NOT NULL
GROUP BY ledger_id, calendar_year, calendar_quarter, batch
WINDOW so_far AS (PARTITION BY ledger_id, calendar_year, calendar_quarter ORDER BY batch)
