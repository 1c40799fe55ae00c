WITH periods AS (
    SELECT min(month_start) AS start_day, last_day(max(month_start)) + 1 AS end_day
    FROM (
        SELECT *, year(month_start) * 12 + month(month_start) - row_number() OVER (ORDER BY month_start) AS run
        FROM $refetched_months
    )
    GROUP BY run
)
SELECT (SELECT coalesce(max(batch_id), 0) + 1 FROM load_batches) AS batch_id,
       strftime(start_day, '%Y%m%d')::BIGINT AS start_date_id, strftime(end_day, '%Y%m%d')::BIGINT AS end_date_id,
       quote_date, rate
FROM periods
LEFT JOIN (SELECT * FROM $undisputed_quotes WHERE currency = 'USD') ON quote_date BETWEEN start_day AND end_day
