-- The rows of each ledger's highest batch.
SELECT * FROM income_book QUALIFY batch_id = max(batch_id) OVER (PARTITION BY ledger_id)
