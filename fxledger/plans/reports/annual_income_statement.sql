SELECT ledger_id, calendar_year, title,
       sum(if(calendar_quarter = 1, worth, 0))::DECIMAL(29,4) AS q1,
       sum(if(calendar_quarter = 2, worth, 0))::DECIMAL(29,4) AS q2,
       sum(if(calendar_quarter = 3, worth, 0))::DECIMAL(29,4) AS q3,
       sum(if(calendar_quarter = 4, worth, 0))::DECIMAL(29,4) AS q4,
       sum(if(calendar_quarter <= 2, worth, 0))::DECIMAL(29,4) AS half_year,
       sum(if(calendar_quarter <= 3, worth, 0))::DECIMAL(29,4) AS nine_months,
       sum(worth)::DECIMAL(29,4) AS full_year, sum(gain)::DECIMAL(29,4) AS gain_value
FROM $current_values LEFT JOIN ledgers USING (ledger_id)
GROUP BY ledger_id, calendar_year, title
