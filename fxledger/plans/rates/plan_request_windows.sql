WITH windows AS (
    SELECT request_id, currency, (elapsed // 55 + 1)::INT AS window_no,
           min(first_day + elapsed::INT) AS from_date, max(first_day + elapsed::INT) AS to_date
    FROM (SELECT *, unnest(range(last_day - first_day + 1)) AS elapsed FROM $request_ranges)
    GROUP BY ALL
)
SELECT request_id, window_no, from_date, to_date,
       'https://rates.example/daily?date_req1=' || strftime(from_date, '%d.%m.%Y')
           || '&date_req2=' || strftime(to_date, '%d.%m.%Y') || '&VAL_NM_RQ=' || currency AS url
FROM windows
