WITH reactions AS (
    SELECT *
    FROM like_calls
    WHERE user_id IN (SELECT id FROM users) AND video_id IN (SELECT id FROM videos)
    QUALIFY row_number() OVER (PARTITION BY user_id, video_id ORDER BY call_id) = 1
)
SELECT v.id, v.likes_count AS stored_count, count(r.call_id) AS actual_count,
       stored_count - actual_count AS drift
FROM videos v
LEFT JOIN reactions r ON r.video_id = v.id AND r.called_at < TIMESTAMP '2019-07-01'
GROUP BY v.id, v.likes_count
HAVING v.likes_count IS DISTINCT FROM count(r.call_id)
