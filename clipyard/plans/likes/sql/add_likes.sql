WITH judged AS (
    SELECT *,
           CASE WHEN user_id IS NULL OR video_id IS NULL THEN 'not_null'
                WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
                WHEN video_id NOT IN (SELECT id FROM videos) THEN 'unknown_video'
                WHEN call_id > min(call_id) OVER (PARTITION BY user_id, video_id) THEN 'duplicate'
           END AS reason
    FROM (SELECT DISTINCT * FROM like_calls)
)
SELECT call_id, user_id, video_id, is_dislike,
       coalesce('Error occured. Code: 23000. Text: ' || reason, 'ok') AS tran_result
FROM judged
