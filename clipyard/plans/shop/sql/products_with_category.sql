SELECT p.seq, p.name AS product_name, p.price, c.category_name
FROM products p
JOIN categories c ON c.id = p.category_id
