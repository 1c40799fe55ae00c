SELECT ledger_id, sold.calendar_year, sold.calendar_quarter, count(*) AS sale_count,
       sum(exchange_value)::DECIMAL(29,4) AS sold_usd, sum(gain)::DECIMAL(29,4) AS gain_value,
       sum(result - gain)::DECIMAL(29,4) AS loss_value, sum(result)::DECIMAL(29,4) AS net_value
FROM $current_values JOIN $calendar_days sold ON sold.date_id = exchange_date_id
WHERE result IS NOT NULL
GROUP BY ALL
