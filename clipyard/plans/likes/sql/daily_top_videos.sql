WITH reactions AS (
    SELECT *
    FROM like_calls
    WHERE user_id IN (SELECT id FROM users) AND video_id IN (SELECT id FROM videos)
    QUALIFY row_number() OVER (PARTITION BY user_id, video_id ORDER BY call_id) = 1
),
daily AS (
    SELECT called_at::DATE AS like_date, video_id, count(*) AS n_likes
    FROM reactions
    WHERE NOT is_dislike
    GROUP BY like_date, video_id
)
SELECT like_date, video_id, video_name, n_likes,
       row_number() OVER (PARTITION BY like_date ORDER BY n_likes DESC, video_id) AS position
FROM daily
JOIN videos ON id = video_id
QUALIFY position <= 10
