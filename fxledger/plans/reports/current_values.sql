-- The current versions that the reports count.
SELECT * FROM $stored_values WHERE end_batch_id IS NULL AND day IS NOT NULL
