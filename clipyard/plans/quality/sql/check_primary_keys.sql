WITH key_values (table_name, key_1, key_2) AS (
    SELECT 'like_calls', user_id, video_id FROM like_calls
    UNION ALL SELECT 'comment_likes', user_id, comment_id FROM comment_likes
    UNION ALL SELECT 'channel_subscriptions', user_id, channel_id FROM channel_subscriptions
    UNION ALL SELECT 'products', id, NULL FROM products WHERE id IS NOT NULL
)
SELECT table_name, key_1, key_2, count(*) AS n_rows,
       CASE WHEN table_name <> 'products' AND (key_1 IS NULL OR key_2 IS NULL) THEN 'null_key'
            WHEN count(*) > 1 THEN 'duplicate'
       END AS violation
FROM key_values
GROUP BY table_name, key_1, key_2
HAVING violation IS NOT NULL
