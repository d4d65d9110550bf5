WITH texts (table_name, row_id, column_name, content, max_length) AS (
    SELECT 'users', id, unnest(['firstname', 'lastname', 'username', 'email', 'password_hash']),
           unnest([firstname, lastname, username, email, password_hash]), 200
    FROM users
    UNION ALL
    SELECT 'user_data', user_id, unnest(['gender', 'country', 'hometown', 'bio']),
           unnest([gender, country, hometown, bio]), unnest([1, 200, 200, 1000])
    FROM user_data
    UNION ALL
    SELECT 'channels', id, unnest(['channel_name', 'description', 'primary_language']),
           unnest([channel_name, description, primary_language]), unnest([200, 1000, 50])
    FROM channels
    UNION ALL
    SELECT 'videos', id, unnest(['video_name', 'description', 'uniq_id']),
           unnest([video_name, description, uniq_id]), unnest([200, 1000, 20])
    FROM videos
    UNION ALL
    SELECT 'video_comments', id, 'comment_text', comment_text, 1000
    FROM video_comments
    UNION ALL
    SELECT 'products', seq, unnest(['name', 'description']), unnest([name, description]),
           unnest([255, 1023])
    FROM products
)
SELECT table_name, row_id, column_name, 'too_long' AS violation, length(content) AS measured
FROM texts
WHERE length(content) > max_length
UNION ALL
SELECT 'videos', id, 'viewcount', 'out_of_range', viewcount
FROM videos
WHERE viewcount < 0
UNION ALL
SELECT 'videos', id, 'video_length', 'out_of_range', video_length
FROM videos
WHERE video_length NOT BETWEEN 0 AND 16777215
