WITH lots AS (SELECT *, $values_in_cents AS content FROM $stage_income_lots),
books AS (SELECT DISTINCT ledger_id, batch_id FROM lots)
SELECT * FROM $replayed_versions
