SELECT statement_id, count(value_for_multiplication) AS n_factors,
       CASE WHEN count(*) FILTER (value_for_multiplication = 0) > 0 THEN 0
            ELSE coalesce(product(value_for_multiplication), 1)
       END AS product
FROM products
GROUP BY statement_id
