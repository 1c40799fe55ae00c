WITH added_up AS (
    SELECT version_id, calendar_year, ledger_id, income_usd,
           (sum(income_usd) OVER (PARTITION BY calendar_year ORDER BY ledger_id, date_id, version_id))::DECIMAL(29,4)
               AS running_usd
    FROM income_history JOIN $calendar_days USING (date_id)
    WHERE end_batch_id IS NULL AND income_usd > 0
)
SELECT *, (floor(running_usd)::HUGEINT // 100000 - floor(running_usd - income_usd)::HUGEINT // 100000)::BIGINT AS hits
FROM added_up
WHERE hits > 0
