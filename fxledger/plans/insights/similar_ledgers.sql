WITH receipts AS (
    SELECT *, count(*) OVER (PARTITION BY ledger_id) AS size
    FROM (SELECT DISTINCT ledger_id, date_id, income_usd FROM income_history WHERE end_batch_id IS NULL)
    WHERE income_usd IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.ledger_id AS ledger_a, b.ledger_id AS ledger_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM receipts a JOIN receipts b USING (date_id, income_usd)
WHERE a.ledger_id < b.ledger_id
GROUP BY a.ledger_id, b.ledger_id, a.size, b.size
HAVING similarity >= 0.5
