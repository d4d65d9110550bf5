WITH live AS (
    SELECT DISTINCT user_id, channel_id
    FROM channel_subscriptions
    WHERE user_id IS NOT NULL AND channel_id IS NOT NULL AND NOT is_unsubbed
)
SELECT s.user_id, v.id AS video_id, v.video_name, c.channel_name, v.created_at,
       row_number() OVER (
           PARTITION BY s.user_id ORDER BY v.created_at DESC NULLS LAST, v.id
       ) AS position
FROM live s
JOIN channels c ON c.id = s.channel_id
JOIN videos v ON v.channel_id = c.id
