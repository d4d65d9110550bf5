SELECT c.id AS category_id, c.category_name, count(v.id) AS n_videos,
       coalesce(sum(v.viewcount), 0)::BIGINT AS total_views
FROM categories c
LEFT JOIN videos v ON list_contains(v.category_ids, c.id)
GROUP BY c.id, c.category_name
