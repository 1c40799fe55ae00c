-- The rows of "history" whose day is in "rates", in rubles. Outside the calendar, day and quarter are null.
SELECT h.*, day, calendar_year, calendar_quarter, round(income_usd * received.rate, 4) AS income,
       round(exchange_value * sold.rate, 4) - round(exchange_value * received.rate, 4) AS result,
       if(result > 0, result, 0) AS gain, ifnull(income, 0) + gain AS worth
FROM history h
JOIN rates received ON received.date_id = h.date_id
LEFT JOIN rates sold ON sold.date_id = h.exchange_date_id
LEFT JOIN $calendar_days c ON c.date_id = h.date_id
