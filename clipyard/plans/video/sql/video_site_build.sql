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
)
SELECT v.id AS video_id, v.video_name, c.channel_name, v.viewcount,
       (SELECT count(DISTINCT l.user_id) FROM like_calls l
        WHERE l.video_id = v.id AND l.user_id IN (FROM loaded_users)) AS likes_count,
       (SELECT count(*) FROM video_comments t
        WHERE t.video_id = v.id AND t.id IN (FROM loaded_comments)) AS comment_count
FROM videos v
JOIN channels c ON c.id = v.channel_id
WHERE v.id IN (FROM loaded_videos)
