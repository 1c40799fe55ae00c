WITH asked AS (
    SELECT request_id, currency, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM $request_ranges
),
runs AS (SELECT *, day - (dense_rank() OVER (PARTITION BY currency ORDER BY day))::INT AS run FROM asked)
SELECT currency, min(day) AS from_date, max(day) AS to_date, count(DISTINCT request_id) AS request_count,
       ceil(count(DISTINCT day) / 55)::INT AS window_count
FROM runs
GROUP BY currency, run
