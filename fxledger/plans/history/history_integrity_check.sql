WITH overlapping AS (
    SELECT DISTINCT a.version_id
    FROM income_history a JOIN income_history b USING (ledger_id, date_id, lot_order)
    WHERE a.version_id <> b.version_id
      AND ifnull(greatest(a.batch_id, b.batch_id) < least(a.end_batch_id, b.end_batch_id), true)
)
SELECT ledger_id, date_id, lot_order, count(*) AS version_count, count(*) - count(end_batch_id) AS current_count,
       count(*) FILTER (end_batch_id <= batch_id) AS backward_count, count(o.version_id) AS overlap_count
FROM income_history h LEFT JOIN overlapping o ON o.version_id = h.version_id
GROUP BY ledger_id, date_id, lot_order
HAVING backward_count + overlap_count > 0
