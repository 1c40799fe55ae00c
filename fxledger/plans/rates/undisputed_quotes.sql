-- One quote per currency and day on which all fetches agree.
SELECT currency, quote_date, min(q.rate) AS rate
FROM rate_quotes q
WHERE quote_date IS NOT NULL
GROUP BY currency, quote_date
HAVING count(DISTINCT q.rate) = 1
