WITH calendar AS $calendar_days, unrated AS $unrated_days,
bounds AS (
    SELECT ledger_id, batch_id, min(c.date_id) AS first_date_id, max(c.date_id) AS last_date_id,
           count(u.day) AS unrated_lots
    FROM income_book
    LEFT JOIN calendar c ON c.day = income_date::DATE
    LEFT JOIN unrated u ON u.day = c.day
    GROUP BY ledger_id, batch_id
)
SELECT ledger_id, batch_id, first_date_id, last_date_id,
       (SELECT count(*) FROM calendar WHERE date_id BETWEEN first_date_id AND last_date_id) AS day_count,
       (SELECT count(*) FROM unrated WHERE date_id BETWEEN first_date_id AND last_date_id) AS missing_days,
       unrated_lots
FROM bounds
