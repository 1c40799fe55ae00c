WITH RECURSIVE members AS (
    SELECT m.ledger_id AS manager_id, m.ledger_id
    FROM ledgers m SEMI JOIN ledgers l ON l.parent_id = m.ledger_id AND l.ledger_id <> m.ledger_id
    UNION
    SELECT manager_id, l.ledger_id FROM members JOIN ledgers l ON l.parent_id = members.ledger_id
)
SELECT manager_id, calendar_year, calendar_quarter, count(DISTINCT ledger_id) AS ledger_count,
       sum(worth)::DECIMAL(29,4) AS income_value
FROM members JOIN $current_values USING (ledger_id)
GROUP BY ALL
