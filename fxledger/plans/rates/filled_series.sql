-- For "quotes" with one row per currency and day, each calendar day's latest quote, up to the last one.
SELECT ends.currency, date_id, rate, quote_date, (day - quote_date)::INT AS age_days
FROM (SELECT currency, max(quote_date) AS last_quoted FROM quotes GROUP BY currency) ends
JOIN $calendar_days ON day <= last_quoted
ASOF JOIN quotes ON quotes.currency = ends.currency AND quote_date <= day
