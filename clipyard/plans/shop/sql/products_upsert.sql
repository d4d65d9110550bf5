WITH versions AS (
    SELECT *, [name, description, price, category_id::VARCHAR, stock_value::VARCHAR] AS content
    FROM products
    WHERE id IS NOT NULL
),
compared AS (
    SELECT *,
           row_number() OVER history > 1
               AND content IS DISTINCT FROM lag(content) OVER history AS is_change
    FROM versions
    WINDOW history AS (PARTITION BY id ORDER BY seq)
),
histories AS (
    SELECT max(seq) AS seq, arg_min(received_at, seq) AS created_at,
           count(*) FILTER (is_change) AS n_changes,
           arg_max(received_at, seq) FILTER (is_change) AS updated_at
    FROM compared
    GROUP BY id
)
SELECT id, name, description, price, category_id, stock_value, created_at, n_changes, updated_at
FROM histories
JOIN products USING (seq)
