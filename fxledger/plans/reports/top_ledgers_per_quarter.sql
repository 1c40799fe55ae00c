SELECT calendar_year, calendar_quarter,
       (row_number() OVER (in_quarter ORDER BY sum(worth) DESC, ledger_id))::INT AS place, ledger_id,
       sum(worth)::DECIMAL(29,4) AS income_value,
       sum(worth)::DOUBLE / nullif(sum(sum(worth)) OVER in_quarter, 0)::DOUBLE AS share
FROM $current_values
GROUP BY calendar_year, calendar_quarter, ledger_id
WINDOW in_quarter AS (PARTITION BY calendar_year, calendar_quarter)
QUALIFY place <= 10
