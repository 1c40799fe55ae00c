SELECT ledger_id, calendar_year, calendar_quarter, batch_id, count(*) AS lot_count,
       sum(worth)::DECIMAL(29,4) AS income_value
FROM $valued_lots
JOIN (SELECT ledger_id, max(batch_id) AS batch_id FROM $stage_income_lots GROUP BY ALL) USING (ledger_id, batch_id)
GROUP BY ALL
