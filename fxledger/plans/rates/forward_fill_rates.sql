WITH quotes AS $undisputed_quotes
SELECT * FROM $filled_series
