WITH published AS (
    SELECT strftime(unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY)), '%Y%m%d')::BIGINT AS date_id, rate
    FROM $quote_intervals
    WHERE currency = 'USD'
),
rates AS (SELECT * FROM published UNION ALL SELECT date_id, rate FROM daily_rates ANTI JOIN published USING (date_id)),
history AS (SELECT * FROM income_history WHERE end_batch_id IS NULL)
SELECT ledger_id, calendar_year, calendar_quarter,
       sum(if(corrected, 0, worth))::DECIMAL(29,4) AS stored_value,
       sum(if(corrected, worth, 0))::DECIMAL(29,4) AS corrected_value
FROM (SELECT *, false AS corrected FROM $current_values UNION ALL SELECT *, true FROM $valued_versions)
WHERE day IS NOT NULL
GROUP BY ALL
HAVING stored_value <> corrected_value
