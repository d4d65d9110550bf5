SELECT seq, stock_value,
       row_number() OVER (
           ORDER BY CASE WHEN stock_value IS NULL THEN 1 WHEN stock_value <> 0 THEN 2 ELSE 3 END,
                    stock_value, seq
       ) AS position
FROM products
