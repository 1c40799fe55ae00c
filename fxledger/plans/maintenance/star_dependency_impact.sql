WITH lines AS MATERIALIZED (SELECT row_number() OVER () AS line_no, l_orderkey, l_suppkey FROM lineitem),
line_paths AS (
    SELECT line_no, s_nationkey AS nation_key, 'l_suppkey' AS column_name, 2 AS level
    FROM lines JOIN supplier ON s_suppkey = l_suppkey
    UNION ALL
    SELECT line_no, c_nationkey, 'l_orderkey', 3
    FROM lines JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
),
dependants AS (
    SELECT nation_key, 'lineitem' AS table_name, arg_min(column_name, level) AS column_name, min(level) AS level
    FROM line_paths GROUP BY line_no, nation_key
    UNION ALL SELECT c_nationkey, 'customer', 'c_nationkey', 1 FROM customer
    UNION ALL SELECT s_nationkey, 'supplier', 's_nationkey', 1 FROM supplier
    UNION ALL SELECT c_nationkey, 'orders', 'o_custkey', 2 FROM orders JOIN customer ON c_custkey = o_custkey
    UNION ALL SELECT c_nationkey, 'events', 'user_id', 2 FROM events JOIN customer ON c_custkey = user_id
)
SELECT nation_key::BIGINT AS nation_key, table_name, column_name, level, count(*) AS row_count
FROM dependants SEMI JOIN nation ON n_nationkey = nation_key
GROUP BY ALL
