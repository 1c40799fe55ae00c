WITH months AS (
    SELECT date_trunc('month', started_at)::DATE AS run_month, ifnull(step, '') AS step, count(*) AS call_count,
           count(DISTINCT ledger_id) AS ledger_count, ifnull(sum(row_count), 0)::BIGINT AS row_total,
           list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL) AS durations
    FROM run_log
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[ceil(len(durations) * 0.5)::BIGINT] AS median_ms,
       durations[ceil(len(durations) * 0.95)::BIGINT] AS p95_ms, durations[-1] AS max_ms
FROM months
