WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(created_at)), 1, 1),
                                  make_date(year(max(created_at)), 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM load_batches
)
SELECT strftime(day, '%Y%m%d')::BIGINT AS date_id, day AS full_date,
       dayofyear(day)::INT AS day_of_year, day(day)::INT AS day_of_month,
       (row_number() OVER (in_quarter ORDER BY day))::INT AS day_of_quarter,
       month(day)::INT AS month_of_year,
       (dense_rank() OVER (in_quarter ORDER BY month(day)))::INT AS month_of_quarter,
       quarter(day)::INT AS calendar_quarter, year(day)::INT AS calendar_year, day_name, month_name,
       last_day(day) AS last_of_month,
       min(day) OVER in_quarter AS first_of_quarter, max(day) OVER in_quarter AS last_of_quarter,
       (count_if(isodow(day) = 7 OR dayofyear(day) = 1) OVER in_year)::INT AS week_of_year,
       monthname(day) AS english_month_name, strftime(day, '%d.%m.%Y') AS russian_date
FROM $russian_names
WINDOW in_quarter AS (PARTITION BY year(day), quarter(day)), in_year AS (PARTITION BY year(day) ORDER BY day)
