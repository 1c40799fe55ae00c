WITH movements AS (
    SELECT ledger_id, date_id, income_usd AS received, 0 AS sold
    FROM income_history WHERE end_batch_id IS NULL AND income_usd IS NOT NULL
    UNION ALL
    SELECT ledger_id, exchange_date_id, 0, exchange_value
    FROM income_history WHERE end_batch_id IS NULL AND exchange_date_id IS NOT NULL AND exchange_value IS NOT NULL
),
balances AS (
    SELECT ledger_id, date_id, sum(received)::DECIMAL(29,4) AS received_usd, sum(sold)::DECIMAL(29,4) AS sold_usd,
           (sum(sum(received - sold)) OVER (PARTITION BY ledger_id ORDER BY date_id))::DECIMAL(29,4) AS balance_usd
    FROM movements
    GROUP BY ledger_id, date_id
)
SELECT balances.*, round(balance_usd * rate, 4)::DECIMAL(29,4) AS balance_value
FROM balances LEFT JOIN daily_rates USING (date_id)
