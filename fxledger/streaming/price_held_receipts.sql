WITH rates AS (
    SELECT date_id, ifnull(stored.rate, quoted.rate) AS rate
    FROM $calendar_days
    LEFT JOIN daily_rates stored USING (date_id)
    ASOF LEFT JOIN (SELECT * FROM $undisputed_quotes WHERE currency = 'USD') quoted ON quote_date <= day
    WHERE stored.rate IS NOT NULL
       OR quoted.rate IS NOT NULL AND day <= (SELECT max(quote_date) FROM $undisputed_quotes WHERE currency = 'USD')
),
history AS (SELECT * FROM $stage_income_lots ANTI JOIN daily_rates USING (date_id))
SELECT row_id, ledger_id, batch_id, date_id, income::DECIMAL(19,4) AS income_value, gain::DECIMAL(19,4) AS gain_value
FROM $valued_versions
