WITH RECURSIVE placed AS (
    SELECT log_id, duration_ms, ifnull(step, '') AS path, []::BIGINT[] AS callers
    FROM run_log c ANTI JOIN run_log p ON p.log_id = c.parent_id
    UNION ALL
    SELECT c.log_id, c.duration_ms, path || '/' || ifnull(step, ''), list_append(callers, placed.log_id)
    FROM placed JOIN run_log c ON c.parent_id = placed.log_id
),
below AS (SELECT log_id, count(*) AS calls FROM (SELECT unnest(callers) AS log_id FROM placed) GROUP BY log_id),
children AS (SELECT parent_id AS log_id, sum(duration_ms) AS child_ms FROM run_log GROUP BY parent_id)
SELECT log_id, len(callers)::INT AS depth, path, ifnull(calls, 0) AS descendant_count,
       (duration_ms - ifnull(child_ms, 0))::BIGINT AS own_ms
FROM placed LEFT JOIN below USING (log_id) LEFT JOIN children USING (log_id)
