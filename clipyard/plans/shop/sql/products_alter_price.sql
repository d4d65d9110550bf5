WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+ *') THEN TRY_CAST(price AS BIGINT)
           END AS amount
    FROM products
)
SELECT seq, name, amount AS price, category_id, p.price IS NOT NULL AND amount IS NULL AS unparsed
FROM parsed p
