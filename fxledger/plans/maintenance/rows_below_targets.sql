-- For each "origin" in "targets", the rows of "pointers" that lead to its "target_id", at their lowest level.
-- References straight to the target count only from the tables in its list "open_tables".
WITH RECURSIVE chains AS (
    SELECT origin, target_id, table_name, row_key, parent_key, repeats, 1 AS level, [table_name || row_key] AS seen
    FROM targets JOIN pointers ON parent_table = 'ledgers' AND parent_key = target_id
    WHERE ifnull(list_contains(open_tables, table_name), true) AND (table_name, row_key) <> ('ledgers', target_id)
    UNION ALL
    SELECT origin, target_id, p.table_name, p.row_key, p.parent_key, p.repeats, level + 1,
           list_append(seen, p.table_name || p.row_key)
    FROM chains c JOIN pointers p ON p.parent_table = c.table_name AND p.parent_key = c.row_key
    WHERE NOT list_contains(seen, p.table_name || p.row_key) AND (p.table_name, p.row_key) <> ('ledgers', target_id)
)
SELECT origin, table_name, row_key, min(level) AS level, max(repeats) AS repeats
FROM chains
GROUP BY origin, table_name, row_key, if(table_name = 'sheet_rows', parent_key, NULL)
