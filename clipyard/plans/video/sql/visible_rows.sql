WITH shown_users AS (SELECT id FROM users WHERE NOT is_deleted),
shown_channels AS (SELECT id FROM channels WHERE NOT is_deleted AND user_id IN (FROM shown_users)),
shown_videos AS (SELECT id FROM videos WHERE NOT is_deleted AND channel_id IN (FROM shown_channels))
SELECT 'users' AS table_name, id FROM shown_users
UNION ALL SELECT 'channels', id FROM shown_channels
UNION ALL SELECT 'videos', id FROM shown_videos
UNION ALL
SELECT 'video_comments', id
FROM video_comments
WHERE NOT is_deleted AND user_id IN (FROM shown_users) AND video_id IN (FROM shown_videos)
