SELECT ledger_id, income_date::DATE AS income_day, income_usd, count(*) AS row_count, min(row_id) AS first_row_id,
       (sum(income_usd) - income_usd)::DECIMAL(29,4) AS extra_usd
FROM $latest_book_rows
WHERE income_date IS NOT NULL AND income_usd IS NOT NULL
GROUP BY ledger_id, income_day, income_usd
HAVING row_count > 1
