SELECT date_id,
       CASE WHEN s.rate IS NULL THEN 'missing' WHEN p.rate IS NULL THEN 'unsupported' ELSE 'stale' END AS status,
       s.rate AS stored_rate, p.rate AS published_rate
FROM $calendar_days
LEFT JOIN daily_rates s USING (date_id)
LEFT JOIN (SELECT * FROM $forward_fill_rates WHERE currency = 'USD') p USING (date_id)
WHERE s.rate IS DISTINCT FROM p.rate
