WITH months AS $refetched_months,
quotes AS (
    SELECT * FROM $undisputed_quotes SEMI JOIN months ON quote_date BETWEEN month_start AND last_day(month_start) + 1
    WHERE currency = 'USD'
),
filled AS (
    SELECT * FROM $filled_series WHERE date_id // 100 IN (SELECT strftime(month_start, '%Y%m')::BIGINT FROM months)
)
SELECT date_id, coalesce(filled.rate, s.rate) AS rate,
       if(filled.rate IS NULL, s.batch_id, (SELECT max(batch_id) FROM load_batches)) AS batch_id,
       CASE WHEN filled.rate IS NULL THEN 'kept' WHEN s.rate IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM daily_rates s FULL JOIN filled USING (date_id)
