SELECT o_orderkey AS id, o_custkey AS user_id, o_orderdate AS created_at
FROM orders
WHERE o_orderstatus IN ('F', 'P')
