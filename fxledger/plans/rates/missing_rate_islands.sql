SELECT ledger_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count
FROM (SELECT *, day - (row_number() OVER (PARTITION BY ledger_id ORDER BY day))::INT AS run FROM $unrated_ledger_days)
GROUP BY ledger_id, run
