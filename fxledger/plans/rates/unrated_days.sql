-- The calendar days without a stored rate.
SELECT * FROM $calendar_days WHERE date_id NOT IN (SELECT date_id FROM daily_rates)
