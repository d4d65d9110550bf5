SELECT seq, name, description, coalesce(name, description) IS NOT NULL AS accepted,
       CASE WHEN NOT accepted THEN '45000' END AS error_code,
       CASE WHEN NOT accepted THEN 'Both name and desc can''t be null' END AS error_message
FROM products
