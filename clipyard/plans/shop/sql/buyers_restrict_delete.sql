SELECT c_custkey,
       count(o_orderkey) FILTER (o_orderdate < TIMESTAMP '2001-01-01') AS n_purged,
       count(o_orderkey) - n_purged AS n_orders,
       n_orders = 0 AS deleted,
       CASE WHEN n_orders > 0 THEN '23000' END AS error_code
FROM customer
LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey
