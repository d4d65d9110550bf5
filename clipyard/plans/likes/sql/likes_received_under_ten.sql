WITH reactions AS (
    SELECT *
    FROM like_calls
    WHERE user_id IS NOT NULL AND video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, video_id ORDER BY call_id) = 1
)
SELECT count(*) AS n_likes
FROM reactions r
JOIN videos v ON v.id = r.video_id
JOIN channels c ON c.id = v.channel_id
JOIN user_data p ON p.user_id = c.user_id
WHERE NOT r.is_dislike AND p.birthday > DATE '2009-10-01'
