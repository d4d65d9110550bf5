WITH referrals (table_name, column_name, parent, id) AS (
    SELECT 'user_data', 'user_id', 'users', user_id FROM user_data
    UNION ALL SELECT 'channels', 'user_id', 'users', user_id FROM channels
    UNION ALL SELECT 'videos', 'channel_id', 'channels', channel_id FROM videos
    UNION ALL SELECT 'videos', 'category_ids', 'categories', unnest(category_ids) FROM videos
    UNION ALL SELECT 'like_calls', 'user_id', 'users', user_id FROM like_calls
    UNION ALL SELECT 'like_calls', 'video_id', 'videos', video_id FROM like_calls
    UNION ALL SELECT 'video_comments', 'user_id', 'users', user_id FROM video_comments
    UNION ALL SELECT 'video_comments', 'video_id', 'videos', video_id FROM video_comments
    UNION ALL SELECT 'comment_likes', 'user_id', 'users', user_id FROM comment_likes
    UNION ALL SELECT 'comment_likes', 'comment_id', 'video_comments', comment_id FROM comment_likes
    UNION ALL SELECT 'products', 'category_id', 'categories', category_id FROM products
    UNION ALL SELECT 'channel_subscriptions', 'user_id', 'users', user_id FROM channel_subscriptions
    UNION ALL
    SELECT 'channel_subscriptions', 'channel_id', 'channels', channel_id FROM channel_subscriptions
),
parents (parent, id) AS (
    SELECT 'users', id FROM users
    UNION ALL SELECT 'channels', id FROM channels
    UNION ALL SELECT 'videos', id FROM videos
    UNION ALL SELECT 'video_comments', id FROM video_comments
    UNION ALL SELECT 'categories', id FROM categories
)
SELECT table_name, column_name, id AS missing_id, count(*) AS n_references
FROM referrals
ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
GROUP BY table_name, column_name, id
