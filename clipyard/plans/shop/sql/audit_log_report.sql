WITH inserts AS (
    SELECT 'users' AS tablename, username AS name_field, created_at FROM users
    UNION ALL SELECT 'categories', category_name, created_at FROM categories
    UNION ALL SELECT 'products', name, received_at FROM products
),
entries AS (
    SELECT *, coalesce(created_at, TIMESTAMP '2019-10-01 12:00:00') AS added_at,
           CASE WHEN added_at < TIMESTAMP '2019-09-01' THEN 1
                WHEN added_at < TIMESTAMP '2019-09-16 12:00:00' THEN 2
                ELSE 3
           END AS batch
    FROM inserts
)
SELECT after_batch, tablename, added_at::DATE AS added_date,
       count(*) AS n_entries, count(name_field) AS n_named
FROM entries
JOIN (VALUES (1), (2), (3)) readings(after_batch) ON batch <= after_batch
GROUP BY ALL
