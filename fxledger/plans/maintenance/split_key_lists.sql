WITH lists AS (
    SELECT request_id, [trim(piece, ' ') FOR piece IN string_split(key_list, ',') IF trim(piece, ' ') <> ''] AS items
    FROM move_requests
),
items AS (SELECT request_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM lists),
spelled AS (SELECT *, if(regexp_full_match(item, '[0-9]{1,18}'), try_cast(item AS BIGINT), NULL) AS id FROM items)
SELECT request_id, item_no, item, id AS ledger_id, ledgers.ledger_id IS NOT NULL AS known
FROM spelled LEFT JOIN ledgers ON ledgers.ledger_id = id
