WITH daily AS (
    SELECT day, count(*) AS lots, sum(income_usd) AS usd
    FROM income_history JOIN $calendar_days USING (date_id)
    WHERE end_batch_id IS NULL
    GROUP BY day
)
SELECT request_id,
       coalesce(sum(lots) FILTER (day < to_at::DATE), 0)::BIGINT AS lot_count,
       coalesce(sum(usd) FILTER (day < to_at::DATE), 0)::DECIMAL(29,4) AS income_usd,
       coalesce(sum(lots), 0)::BIGINT AS lot_count_inclusive,
       coalesce(sum(usd), 0)::DECIMAL(29,4) AS income_usd_inclusive
FROM rate_requests LEFT JOIN daily ON day BETWEEN from_at::DATE AND to_at::DATE
WHERE currency = 'USD'
GROUP BY request_id
