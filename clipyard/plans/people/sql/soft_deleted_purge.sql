WITH gone_users AS (SELECT id FROM users WHERE is_deleted),
gone_categories AS (SELECT id FROM categories WHERE is_deleted),
gone_channels AS (SELECT id FROM channels WHERE is_deleted OR user_id IN (FROM gone_users)),
gone_videos AS (SELECT id FROM videos WHERE is_deleted OR channel_id IN (FROM gone_channels)),
gone_comments AS (
    SELECT id
    FROM video_comments
    WHERE is_deleted OR user_id IN (FROM gone_users) OR video_id IN (FROM gone_videos)
),
links AS (SELECT id, unnest(category_ids) AS category_id FROM videos),
fates (table_name, gone) AS (
    SELECT 'users', is_deleted FROM users
    UNION ALL SELECT 'user_data', user_id IN (FROM gone_users) FROM user_data
    UNION ALL SELECT 'channels', id IN (FROM gone_channels) FROM channels
    UNION ALL SELECT 'videos', id IN (FROM gone_videos) FROM videos
    UNION ALL SELECT 'video_comments', id IN (FROM gone_comments) FROM video_comments
    UNION ALL SELECT 'categories', is_deleted FROM categories
    UNION ALL
    SELECT 'video_categories_relations',
           id IN (FROM gone_videos) OR category_id IN (FROM gone_categories)
    FROM links
    UNION ALL
    SELECT 'like_calls', user_id IN (FROM gone_users) OR video_id IN (FROM gone_videos)
    FROM like_calls
    UNION ALL
    SELECT 'channel_subscriptions',
           user_id IN (FROM gone_users) OR channel_id IN (FROM gone_channels)
    FROM channel_subscriptions
    UNION ALL
    SELECT 'comment_likes', user_id IN (FROM gone_users) OR comment_id IN (FROM gone_comments)
    FROM comment_likes
),
all_tables (table_name) AS (
    VALUES ('users'), ('user_data'), ('channels'), ('videos'), ('video_comments'), ('like_calls'),
           ('video_categories_relations'), ('channel_subscriptions'), ('comment_likes'),
           ('categories')
)
SELECT t.table_name,
       count(f.table_name) AS n_before,
       count(*) FILTER (gone) AS n_deleted,
       n_before - n_deleted AS n_after
FROM all_tables t
LEFT JOIN fates f ON f.table_name = t.table_name
GROUP BY t.table_name
