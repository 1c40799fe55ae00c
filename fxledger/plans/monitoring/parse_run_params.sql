WITH lists AS (
    SELECT log_id, [trim(piece, ' ') FOR piece IN string_split(params, ';') IF trim(piece, ' ') <> ''] AS items
    FROM run_log
),
items AS (SELECT log_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM lists)
SELECT log_id, item_no, trim(split_part(item, '=', 1), ' ') AS param_name,
       if(contains(item, '='), trim(regexp_replace(item, '^[^=]*=', ''), ' '), NULL) AS param_value
FROM items
