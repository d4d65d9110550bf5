WITH reactions AS (
    SELECT *
    FROM like_calls
    WHERE user_id IN (SELECT id FROM users) AND video_id IN (SELECT id FROM videos)
    QUALIFY row_number() OVER (PARTITION BY user_id, video_id ORDER BY call_id) = 1
)
SELECT video_id,
       count(*) FILTER (NOT is_dislike) AS n_likes,
       count(*) FILTER (is_dislike) AS n_dislikes,
       count(*) FILTER (is_dislike IS NULL) AS n_unflagged
FROM reactions
GROUP BY video_id
