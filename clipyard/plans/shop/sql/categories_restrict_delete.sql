SELECT c.id, count(p.seq) AS n_products, count(p.seq) > 0 AS blocked,
       max(count(p.seq)) OVER () = 0 AS deleted
FROM categories c
LEFT JOIN products p ON p.category_id = c.id
WHERE c.is_deleted
GROUP BY c.id
