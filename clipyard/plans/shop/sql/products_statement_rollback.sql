WITH judged AS (
    SELECT statement_id, seq,
           CASE WHEN name IS NULL AND description IS NULL THEN '45000'
                WHEN length(name) > 255 OR length(description) > 1023 THEN '22001'
                WHEN NOT EXISTS (FROM categories c WHERE c.id = category_id) THEN '23000'
           END AS code
    FROM products
)
SELECT statement_id, count(*) AS n_rows,
       CASE WHEN count(code) = 0 THEN count(*) ELSE 0 END AS n_inserted,
       min(seq) FILTER (code IS NOT NULL) AS first_bad_seq,
       arg_min(code, seq) FILTER (code IS NOT NULL) AS error_code
FROM judged
GROUP BY statement_id
