-- The first day of each month in which some ledger's latest book lacks a rate.
SELECT DISTINCT date_trunc('month', day)::DATE AS month_start FROM $unrated_ledger_days
