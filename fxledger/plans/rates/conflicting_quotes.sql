SELECT currency, quote_date, count(*) AS row_count, count(DISTINCT rate) AS rate_count,
       min(rate) AS min_rate, max(rate) AS max_rate, first(rate ORDER BY fetched_at DESC, rate DESC) AS latest_rate
FROM rate_quotes
WHERE quote_date IS NOT NULL AND rate IS NOT NULL
GROUP BY currency, quote_date
HAVING rate_count > 1
