WITH reactions AS (
    SELECT *
    FROM like_calls
    WHERE user_id IN (SELECT id FROM users) AND video_id IN (SELECT id FROM videos)
    QUALIFY row_number() OVER (PARTITION BY user_id, video_id ORDER BY call_id) = 1
)
SELECT v.id, count(r.call_id) AS added, v.likes_count + added AS likes_count,
       CASE WHEN added > 0 AND v.likes_count IS NOT NULL THEN TIMESTAMP '2019-10-01 12:00:00'
            ELSE v.updated_at
       END AS updated_at
FROM videos v
LEFT JOIN reactions r ON r.video_id = v.id AND r.called_at >= TIMESTAMP '2019-07-01'
GROUP BY v.id, v.likes_count, v.updated_at
