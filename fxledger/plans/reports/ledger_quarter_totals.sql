-- The quarter totals of "history" at "rates".
SELECT ledger_id, calendar_year, calendar_quarter,
       (sum(worth) FILTER (income IS NOT NULL OR gain > 0))::DECIMAL(29,4) AS income_value
FROM $valued_versions
WHERE end_batch_id IS NULL AND day IS NOT NULL
GROUP BY ALL
