WITH loaded_users AS (
    SELECT min(id)
    FROM users
    WHERE username IS NOT NULL AND email IS NOT NULL AND password_hash IS NOT NULL
    GROUP BY lower(email)
),
loaded_channels AS (
    SELECT min(id)
    FROM channels
    WHERE channel_name IS NOT NULL AND user_id IN (FROM loaded_users)
    GROUP BY lower(channel_name)
),
loaded_videos AS (
    SELECT id
    FROM videos
    WHERE video_name IS NOT NULL AND uniq_id IS NOT NULL AND viewcount IS NOT NULL
      AND video_length IS NOT NULL AND channel_id IN (FROM loaded_channels)
),
loaded_comments AS (
    SELECT id
    FROM video_comments
    WHERE user_id IN (FROM loaded_users) AND video_id IN (FROM loaded_videos)
),
links AS (SELECT id AS video_id, unnest(category_ids) AS category_id FROM videos),
counts (table_name, n_read, n_loaded) AS (
    SELECT 'users', count(*), count(*) FILTER (id IN (FROM loaded_users)) FROM users
    UNION ALL
    SELECT 'categories', count(*), count(*) FROM categories
    UNION ALL
    SELECT 'user_data', count(*), count(*) FILTER (user_id IN (FROM loaded_users)) FROM user_data
    UNION ALL
    SELECT 'channels', count(*), count(*) FILTER (id IN (FROM loaded_channels)) FROM channels
    UNION ALL
    SELECT 'videos', count(*), count(*) FILTER (id IN (FROM loaded_videos)) FROM videos
    UNION ALL
    SELECT 'video_comments', count(*), count(*) FILTER (id IN (FROM loaded_comments))
    FROM video_comments
    UNION ALL
    SELECT 'channel_subscriptions', count(*), count(DISTINCT (user_id, channel_id))
               FILTER (user_id IN (FROM loaded_users) AND channel_id IN (FROM loaded_channels))
    FROM channel_subscriptions
    UNION ALL
    SELECT 'comment_likes', count(*), count(DISTINCT (user_id, comment_id))
               FILTER (user_id IN (FROM loaded_users) AND comment_id IN (FROM loaded_comments))
    FROM comment_likes
    UNION ALL
    SELECT 'video_categories_relations', count(*), count(DISTINCT (video_id, category_id))
               FILTER (video_id IN (FROM loaded_videos)
                       AND category_id IN (SELECT id FROM categories))
    FROM links
)
SELECT *, n_read - n_loaded AS n_rejected
FROM counts
