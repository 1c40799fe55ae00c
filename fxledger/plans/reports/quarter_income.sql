WITH history AS (SELECT * FROM income_history), rates AS (SELECT * FROM daily_rates)
SELECT * FROM $ledger_quarter_totals
