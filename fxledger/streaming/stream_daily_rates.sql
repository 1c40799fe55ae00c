WITH quotes AS (
    SELECT currency, quote_date, first(q.rate ORDER BY fetched_at DESC, q.rate DESC) AS rate
    FROM rate_quotes q
    WHERE quote_date IS NOT NULL AND q.rate IS NOT NULL
    GROUP BY currency, quote_date
)
SELECT * EXCLUDE (age_days) FROM $filled_series
