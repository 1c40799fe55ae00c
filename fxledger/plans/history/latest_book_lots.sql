-- The lots of each ledger's highest batch.
SELECT * FROM $stage_income_lots WHERE row_id IN (SELECT row_id FROM $latest_book_rows)
