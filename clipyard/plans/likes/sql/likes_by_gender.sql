WITH reactions AS (
    SELECT *
    FROM like_calls
    WHERE user_id IS NOT NULL AND video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, video_id ORDER BY call_id) = 1
)
SELECT gender, count(gender) AS n_likes,
       count(gender) > 0 AND count(gender) = max(count(gender)) OVER () AS is_top
FROM reactions
JOIN user_data USING (user_id)
WHERE NOT is_dislike
GROUP BY gender
