WITH regions AS (SELECT r_regionkey AS id FROM region WHERE r_name = 'ASIA'),
nations AS (SELECT n_nationkey AS id FROM nation WHERE n_regionkey IN (FROM regions)),
customers AS (SELECT c_custkey AS id FROM customer WHERE c_nationkey IN (FROM nations)),
their_orders AS (SELECT o_orderkey AS id FROM orders WHERE o_custkey IN (FROM customers))
SELECT table_name, action, id::BIGINT AS row_key, count(*) AS row_count
FROM (
    SELECT 'region' AS table_name, 'deleted' AS action, id FROM regions
    UNION ALL SELECT 'nation', 'deleted', id FROM nations
    UNION ALL SELECT 'customer', 'deleted', id FROM customers
    UNION ALL SELECT 'orders', 'deleted', id FROM their_orders
    UNION ALL SELECT 'lineitem', 'deleted', l_orderkey FROM lineitem WHERE l_orderkey IN (FROM their_orders)
    UNION ALL SELECT 'supplier', 'dangling', s_suppkey FROM supplier WHERE s_nationkey IN (FROM nations)
    UNION ALL SELECT 'events', 'nulled', event_id FROM events WHERE user_id IN (FROM customers)
)
GROUP BY ALL
