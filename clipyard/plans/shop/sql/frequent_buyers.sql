SELECT c_custkey, c_name, count(*) AS n_orders
FROM customer
JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
HAVING count(*) > 10
