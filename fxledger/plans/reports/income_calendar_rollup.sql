SELECT coalesce(day::VARCHAR, month, calendar_year || '-Q' || calendar_quarter, calendar_year::VARCHAR, 'all')
           AS period,
       count(*) AS lot_count, count(DISTINCT ledger_id) AS ledger_count, sum(worth)::DECIMAL(29,4) AS income_value
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM $current_values)
GROUP BY ROLLUP (calendar_year, calendar_quarter, month, day)
HAVING lot_count > 0
