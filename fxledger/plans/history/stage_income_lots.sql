SELECT row_id, ledger_id, batch_id, received.date_id,
       (row_number() OVER (PARTITION BY ledger_id, batch_id, received.date_id ORDER BY row_id))::INT AS lot_order,
       income_usd, sold.date_id AS exchange_date_id, exchange_value, exchange_rate
FROM income_book
JOIN $calendar_days received ON received.day = income_date::DATE
LEFT JOIN $calendar_days sold ON sold.day = exchange_date::DATE
