SELECT o_orderkey, o_custkey, c_custkey IS NOT NULL AS accepted,
       CASE WHEN o_custkey IS NULL THEN 'not_null'
            WHEN c_custkey IS NULL THEN 'unknown_buyer'
       END AS error_message
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
