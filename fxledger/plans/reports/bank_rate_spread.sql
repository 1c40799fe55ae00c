SELECT ledger_id, calendar_year, count(*) AS sale_count, sum(exchange_value)::DECIMAL(29,4) AS sold_usd,
       sum(round(exchange_value * exchange_rate, 4))::DECIMAL(29,4) AS bank_value,
       sum(round(exchange_value * rate, 4))::DECIMAL(29,4) AS official_value,
       (official_value - bank_value)::DECIMAL(29,4) AS spread_value,
       bank_value::DOUBLE / sold_usd::DOUBLE AS average_bank_rate
FROM income_history
JOIN $calendar_days c ON c.date_id = exchange_date_id
JOIN daily_rates r ON r.date_id = exchange_date_id
WHERE end_batch_id IS NULL AND exchange_value > 0 AND exchange_rate > 0
GROUP BY ledger_id, calendar_year
