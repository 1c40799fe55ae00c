SELECT ledger_id,
       CASE WHEN income_date IS NULL THEN 'no_date' WHEN c.day IS NULL THEN 'outside_calendar'
            WHEN rate IS NULL THEN 'no_rate' WHEN b.income_usd IS NULL THEN 'no_amount' ELSE 'priced' END AS fate,
       count(*) AS row_count, coalesce(sum(b.income_usd), 0)::DECIMAL(29,4) AS income_usd,
       sum(round(b.income_usd * rate, 4))::DECIMAL(29,4) AS income_value
FROM $latest_book_rows b
LEFT JOIN $calendar_days c ON c.day = income_date::DATE
LEFT JOIN daily_rates r ON r.date_id = c.date_id
GROUP BY ledger_id, fate
