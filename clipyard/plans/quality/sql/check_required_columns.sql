WITH required (table_name, row_id, column_name, is_missing) AS (
    SELECT 'users', id, unnest(['username', 'email', 'password_hash']),
           unnest([username IS NULL, email IS NULL, password_hash IS NULL])
    FROM users
    UNION
    SELECT 'channels', id, unnest(['user_id', 'channel_name']),
           unnest([user_id IS NULL, channel_name IS NULL])
    FROM channels
    UNION
    SELECT 'videos', id,
           unnest(['channel_id', 'video_name', 'uniq_id', 'viewcount', 'video_length']),
           unnest([channel_id IS NULL, video_name IS NULL, uniq_id IS NULL, viewcount IS NULL,
                   video_length IS NULL])
    FROM videos
    UNION
    SELECT 'video_comments', id, unnest(['user_id', 'video_id']),
           unnest([user_id IS NULL, video_id IS NULL])
    FROM video_comments
    UNION
    SELECT 'like_calls', call_id, unnest(['user_id', 'video_id']),
           unnest([user_id IS NULL, video_id IS NULL])
    FROM like_calls
    UNION
    SELECT 'products', seq, 'category_id', category_id IS NULL
    FROM products
)
SELECT table_name, row_id, column_name
FROM required
WHERE is_missing
