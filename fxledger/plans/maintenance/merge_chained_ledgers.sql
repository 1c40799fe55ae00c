WITH candidates AS (
    SELECT old_ledger_id, final_ledger_id AS new_ledger_id FROM $resolve_merge_chains WHERE status = 'resolved'
)
SELECT * FROM $merge_outcomes
