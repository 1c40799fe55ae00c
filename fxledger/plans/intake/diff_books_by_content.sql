WITH pairs AS (
    SELECT ledger_id, batch_id, lag(batch_id) OVER (PARTITION BY ledger_id ORDER BY batch_id) AS previous_batch_id
    FROM (SELECT DISTINCT ledger_id, batch_id FROM income_book)
    QUALIFY previous_batch_id IS NOT NULL
)
SELECT p.ledger_id, p.batch_id, p.previous_batch_id, income_date::DATE AS income_day, income_usd,
       exchange_date::DATE AS exchange_day, exchange_value, exchange_rate,
       sum(if(b.batch_id = p.batch_id, 1, -1))::BIGINT AS row_change
FROM pairs p
JOIN income_book b ON b.ledger_id = p.ledger_id AND b.batch_id IN (p.batch_id, p.previous_batch_id)
GROUP BY ALL
HAVING row_change <> 0
