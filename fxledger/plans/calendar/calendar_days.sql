-- The days for which books are kept.
SELECT range::DATE AS day, strftime(range, '%Y%m%d')::BIGINT AS date_id,
       year(range)::INT AS calendar_year, quarter(range)::INT AS calendar_quarter
FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2023-01-01', INTERVAL 1 DAY)
