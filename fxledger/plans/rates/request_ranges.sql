-- The days that each request asks for, unless it starts after its end.
SELECT request_id, currency, from_at IS NULL OR to_at IS NULL AS whole_year,
       if(whole_year, make_date(year(requested_at), 1, 1), from_at::DATE) AS first_day,
       least(if(whole_year, make_date(year(requested_at), 12, 31), to_at::DATE), requested_at::DATE) AS last_day
FROM rate_requests
WHERE first_day <= last_day
