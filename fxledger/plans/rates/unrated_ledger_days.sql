-- Per ledger, the unrated days between the first and last lot of its latest book.
SELECT ledger_id, day
FROM (
    SELECT ledger_id, min(day) AS first_day, max(day) AS last_day
    FROM $latest_book_rows JOIN $calendar_days ON day = income_date::DATE
    GROUP BY ledger_id
)
JOIN $unrated_days ON day BETWEEN first_day AND last_day
