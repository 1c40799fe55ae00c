WITH prices AS (
    SELECT date_id, quote_date, rate
    FROM $calendar_days
    ASOF LEFT JOIN (SELECT * FROM $undisputed_quotes WHERE currency = 'USD') ON quote_date <= day
)
SELECT version_id, ledger_id, h.date_id, received.quote_date, received.rate,
       round(income_usd * received.rate, 4)::DECIMAL(19,4) AS income_value,
       greatest(round(exchange_value * sold.rate, 4) - round(exchange_value * received.rate, 4), 0)::DECIMAL(19,4)
           AS gain_value
FROM income_history h
JOIN prices received ON received.date_id = h.date_id
LEFT JOIN prices sold ON sold.date_id = h.exchange_date_id
WHERE end_batch_id IS NULL
