WITH dates AS (
    SELECT ledger_id, unnest([income_date, exchange_date])::DATE AS used
    FROM $latest_book_rows
    WHERE year(income_date) BETWEEN 2019 AND 2022
),
bounds AS (
    SELECT ledger_id, min(used) AS first_used, max(used) AS last_used
    FROM dates
    WHERE year(used) BETWEEN 2019 AND 2022
    GROUP BY ledger_id
),
missing AS (
    SELECT ledger_id, day, year(day) * 12 + month(day) AS month_no,
           month_no - dense_rank() OVER (PARTITION BY ledger_id ORDER BY month_no) AS run
    FROM bounds JOIN $unrated_days ON day BETWEEN first_used AND last_used
)
SELECT ledger_id, strftime(min(day), '%Y%m01')::BIGINT AS start_date_id,
       strftime(last_day(max(day)) + 1, '%Y%m%d')::BIGINT AS end_date_id, count(*)::INT AS missing_days
FROM missing
GROUP BY ledger_id, run
