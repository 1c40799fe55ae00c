WITH customers AS (SELECT c_custkey AS id FROM customer WHERE c_nationkey = 19),
their_orders AS (SELECT o_orderkey AS id FROM orders WHERE o_custkey IN (FROM customers))
SELECT table_name, action, id::BIGINT AS row_key, count(*) AS row_count
FROM (
    SELECT 'nation' AS table_name, 'deleted' AS action, n_nationkey AS id FROM nation WHERE n_nationkey = 19
    UNION ALL SELECT 'supplier', 'moved', s_suppkey FROM supplier WHERE s_nationkey = 19
    UNION ALL SELECT 'customer', 'deleted', id FROM customers
    UNION ALL SELECT 'orders', 'deleted', id FROM their_orders
    UNION ALL SELECT 'lineitem', 'deleted', l_orderkey FROM lineitem WHERE l_orderkey IN (FROM their_orders)
    UNION ALL SELECT 'events', 'dangling', event_id FROM events WHERE user_id IN (FROM customers)
)
GROUP BY ALL
