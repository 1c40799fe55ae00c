WITH failed AS (SELECT * FROM run_log WHERE error_text <> '')
SELECT ifnull(f.step, '') AS step, regexp_replace(f.error_text, '[0-9]+', '#', 'g') AS message,
       count(*) AS failure_count, count(DISTINCT ifnull(f.ledger_id, outermost.ledger_id)) AS ledger_count,
       min(f.started_at) AS first_at, max(f.started_at) AS last_at
FROM failed f LEFT JOIN run_log outermost ON outermost.log_id = f.main_id
WHERE NOT EXISTS (SELECT 1 FROM failed child WHERE child.parent_id = f.log_id AND child.log_id <> f.log_id)
GROUP BY ALL
