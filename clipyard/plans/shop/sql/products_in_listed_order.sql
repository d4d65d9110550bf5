SELECT seq, category_id, name, row_number() OVER (ORDER BY place, seq) AS position
FROM products
JOIN (VALUES (5, 1), (1, 2), (2, 3)) listed (listed_id, place) ON listed_id = category_id
