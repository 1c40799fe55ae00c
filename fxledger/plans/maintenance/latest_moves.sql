-- Per operation and old ledger, the last request that names two different ledgers.
SELECT operation, old_ledger_id, arg_max(m.new_ledger_id, request_id) AS new_ledger_id
FROM move_requests m
WHERE old_ledger_id <> m.new_ledger_id
GROUP BY operation, old_ledger_id
