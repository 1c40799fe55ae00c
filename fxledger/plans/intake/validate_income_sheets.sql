WITH cells AS (
    UNPIVOT (SELECT DISTINCT * EXCLUDE (note) FROM sheet_rows)
    ON income_date, income_usd, exchange_date, exchange_value, exchange_rate
    INTO NAME column_name VALUE cell_text
),
judged AS (
    SELECT *, trim(cell_text, ' ') AS cell,
           CASE WHEN cell = '' THEN NULL
                WHEN column_name IN ('income_date', 'exchange_date') THEN
                    if(regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                       AND year(try_cast(cell AS TIMESTAMP)) > 0, NULL, 'bad_date')
                WHEN NOT regexp_full_match(cell, '-?\d+(\.\d+)?') THEN 'bad_amount'
                WHEN try_cast(cell AS DECIMAL(19,4)) IS NULL THEN 'too_large' END AS reason
    FROM cells
)
SELECT sheet_id, row_no, column_name, ledger_id, cell_text, reason,
       count(*) OVER (PARTITION BY sheet_id) AS sheet_bad_cells
FROM judged
WHERE reason IS NOT NULL
