WITH reported AS (
    SELECT calendar_year, calendar_quarter, min(batch_id) AS report_batch_id
    FROM (SELECT calendar_year, calendar_quarter, max(day) + 1 AS next_day FROM $calendar_days GROUP BY ALL)
    JOIN load_batches ON created_at >= next_day
    GROUP BY ALL
)
SELECT ledger_id, calendar_year, calendar_quarter, report_batch_id,
       sum(if(batch_id <= report_batch_id AND ifnull(end_batch_id > report_batch_id, true), worth, 0))::DECIMAL(29,4)
           AS reported_value,
       sum(if(end_batch_id IS NULL, worth, 0))::DECIMAL(29,4) AS current_value
FROM $stored_values JOIN reported USING (calendar_year, calendar_quarter)
GROUP BY ALL
HAVING reported_value <> current_value
