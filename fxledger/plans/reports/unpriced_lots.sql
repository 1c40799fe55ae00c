SELECT version_id, ledger_id, date_id, exchange_date_id, income_usd, exchange_value,
       CASE WHEN date_id NOT IN (SELECT date_id FROM daily_rates) THEN 'no_income_rate'
            WHEN income_usd IS NULL THEN 'no_amount'
            WHEN exchange_value IS NULL THEN if(exchange_date_id IS NULL, NULL, 'no_sale_value')
            WHEN exchange_date_id IS NULL THEN 'no_sale_date'
            WHEN exchange_date_id NOT IN (SELECT date_id FROM daily_rates) THEN 'no_sale_rate' END AS reason
FROM income_history
WHERE end_batch_id IS NULL AND reason IS NOT NULL
