-- The versions that "lots" leave when each ledger's "books" are taken in order.
SELECT ledger_id, date_id, lot_order, batch_id, end_batch_id,
       income_usd, exchange_date_id, exchange_value, exchange_rate
FROM lots
LEFT JOIN (
    SELECT lot.row_id, min(later.batch_id) AS end_batch_id
    FROM lots lot
    JOIN books later ON later.ledger_id = lot.ledger_id AND later.batch_id > lot.batch_id
    ANTI JOIN lots same ON same.ledger_id = lot.ledger_id AND same.batch_id = later.batch_id
        AND same.date_id = lot.date_id AND same.lot_order = lot.lot_order AND same.content = lot.content
    GROUP BY lot.row_id
) USING (row_id)
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY ledger_id, date_id, lot_order, end_batch_id)
