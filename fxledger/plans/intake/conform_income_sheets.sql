SELECT DISTINCT sheet_id, row_no, ledger_id,
       try_cast(trim(income_date, ' ') AS TIMESTAMP) AS income_date,
       try_cast(trim(income_usd, ' ') AS DECIMAL(19,4)) AS income_usd,
       try_cast(trim(exchange_date, ' ') AS TIMESTAMP) AS exchange_date,
       try_cast(trim(exchange_value, ' ') AS DECIMAL(19,4)) AS exchange_value,
       try_cast(trim(exchange_rate, ' ') AS DECIMAL(19,4)) AS exchange_rate
FROM sheet_rows
WHERE sheet_id NOT IN (SELECT sheet_id FROM $validate_income_sheets)
