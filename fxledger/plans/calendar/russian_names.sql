-- The rows of "days" with their weekday and month in Russian.
SELECT day,
       ['понедельник', 'вторник', 'среда', 'четверг', 'пятница', 'суббота', 'воскресенье'][isodow(day)] AS day_name,
       ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь',
        'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'][month(day)] AS month_name
FROM days
