WITH history AS $transform_income_history, rates AS $transform_daily_rates
SELECT * FROM $ledger_quarter_totals
