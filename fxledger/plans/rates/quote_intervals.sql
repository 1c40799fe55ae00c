SELECT q.currency, q.quote_date AS valid_from, coalesce(later.quote_date - 1, q.quote_date) AS valid_to, q.rate
FROM $undisputed_quotes q
ASOF LEFT JOIN $undisputed_quotes later ON later.currency = q.currency AND later.quote_date > q.quote_date
