WITH inserted AS (
    SELECT seq, id, name
    FROM products
    WHERE category_id IN (SELECT id FROM categories)
    QUALIFY id IS NULL OR seq = min(seq) OVER (PARTITION BY id)
),
entries (turn, tablename, row_id, name_field) AS (
    SELECT 1, 'users', id, username FROM users
    UNION ALL
    SELECT 2, 'categories', id, category_name FROM categories
    UNION ALL
    SELECT 3, 'products',
           coalesce(
               id, greatest(max(id) OVER (), 0) + row_number() OVER (PARTITION BY id ORDER BY seq)
           ),
           name
    FROM inserted
)
SELECT row_number() OVER (ORDER BY turn, row_id) AS id, TIMESTAMP '2019-10-01 12:00:00' AS added_at,
       tablename, row_id, name_field
FROM entries
