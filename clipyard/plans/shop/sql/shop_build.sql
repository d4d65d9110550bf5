WITH loaded AS (
    SELECT seq, p.id, name, TRY_CAST(price AS BIGINT) AS amount, category_id, category_name
    FROM products p
    JOIN categories c ON c.id = category_id
    WHERE coalesce(name, description) IS NOT NULL
      AND (price IS NULL OR (regexp_full_match(price, ' *[+-]?[0-9]+ *') AND amount IS NOT NULL))
    QUALIFY p.id IS NULL OR seq = min(seq) OVER (PARTITION BY p.id)
),
written AS (
    SELECT 'products' AS table_name,
           coalesce(id, greatest(max(id) OVER (), 0)
                        + row_number() OVER (PARTITION BY id ORDER BY seq)) AS id,
           name, amount AS price, category_name, 0::BIGINT AS n_dependents
    FROM loaded
    UNION ALL
    SELECT 'buyers', c_custkey, c_name, NULL, NULL,
           (SELECT count(*) FROM orders WHERE o_custkey = c_custkey)
    FROM customer
    UNION ALL
    SELECT 'categories', id, category_name, NULL, NULL,
           (SELECT count(*) FROM loaded WHERE category_id = c.id)
    FROM categories c
)
SELECT *, 1::BIGINT AS n_logged FROM written
