WITH runs AS (SELECT * FROM run_log WHERE parent_id IS NULL AND ended_at > started_at)
SELECT a.log_id, a.ledger_id, a.started_at, a.ended_at, count(*) AS overlap_count
FROM runs a JOIN runs b ON a.ledger_id = b.ledger_id
WHERE a.log_id <> b.log_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
