SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY row_id) AS line_no,
       concat(strftime(income_date, '%d.%m.%Y'), ';', regexp_replace(income_usd::VARCHAR, '\.?0*$', ''), ';',
              strftime(exchange_date, '%d.%m.%Y'), ';', regexp_replace(exchange_value::VARCHAR, '\.?0*$', ''), ';',
              regexp_replace(exchange_rate::VARCHAR, '\.?0*$', '')) AS line
FROM $latest_book_rows
