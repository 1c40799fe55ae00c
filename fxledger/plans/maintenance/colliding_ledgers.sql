-- The old ledgers of "moves" that share a lot key with their new ledger or with another that moves to it.
SELECT m.old_ledger_id
FROM moves m
JOIN (SELECT DISTINCT new_ledger_id, unnest([old_ledger_id, new_ledger_id]) AS rival FROM moves) USING (new_ledger_id)
JOIN income_history own ON own.ledger_id = m.old_ledger_id
JOIN income_history other ON other.ledger_id = rival AND other.date_id = own.date_id AND other.lot_order = own.lot_order
WHERE rival <> m.old_ledger_id
