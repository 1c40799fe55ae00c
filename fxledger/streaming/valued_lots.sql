-- The lots of all landed books whose day has a stored rate, in rubles.
WITH history AS $stage_income_lots, rates AS (SELECT * FROM daily_rates)
SELECT * FROM $valued_versions
