WITH candidates AS (SELECT * FROM $latest_moves WHERE operation = 3)
SELECT * FROM $merge_outcomes
