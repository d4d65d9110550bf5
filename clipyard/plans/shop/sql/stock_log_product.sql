WITH factors AS (SELECT coalesce(value_for_multiplication, 1) AS factor FROM products)
SELECT count(*) AS n_factors, sum(ln(factor)) AS log_sum,
       CASE WHEN log_sum <= 709 THEN round(exp(log_sum)) END AS product
FROM factors
WHERE factor > 0
