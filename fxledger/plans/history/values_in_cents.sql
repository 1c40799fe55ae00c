-- An expression: a lot's values with money rounded to cents.
{'usd': round(income_usd, 2), 'day': exchange_date_id, 'sold': round(exchange_value, 2), 'at': round(exchange_rate, 2)}
