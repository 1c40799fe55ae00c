WITH stored AS $calendar_days,
days AS (
    SELECT day FROM stored
    UNION
    SELECT unnest(generate_series(min(income_date)::DATE, max(income_date)::DATE, INTERVAL 1 DAY))::DATE
    FROM income_book
),
named AS (SELECT *, day NOT IN (SELECT day FROM stored) AS added FROM $russian_names)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_id, day AS full_date,
       if(added, dayname(day), day_name) AS day_name, if(added, monthname(day), month_name) AS month_name, added
FROM named
