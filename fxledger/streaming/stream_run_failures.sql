SELECT started_at::DATE AS run_day, ifnull(step, '') AS step, count(*) AS call_count,
       count(*) FILTER (error_text <> '') AS failed_count, count(*) - count(ended_at) AS unfinished_count,
       ifnull(sum(row_count) FILTER (ifnull(error_text, '') = '' AND ended_at IS NOT NULL), 0)::BIGINT AS rows_loaded
FROM run_log
GROUP BY ALL
