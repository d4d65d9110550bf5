WITH judged AS (
    SELECT *,
           CASE WHEN user_id IS NULL OR comment_id IS NULL THEN 'not_null'
                WHEN user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
                WHEN comment_id NOT IN (SELECT id FROM video_comments) THEN 'unknown_comment'
                WHEN call_id > min(call_id) OVER (PARTITION BY user_id, comment_id)
                  OR EXISTS (FROM comment_likes l
                             WHERE l.user_id = c.user_id AND l.comment_id = c.comment_id)
                THEN 'duplicate'
           END AS reason
    FROM (SELECT DISTINCT * FROM comment_like_calls) c
)
SELECT call_id, user_id, comment_id, is_dislike,
       coalesce('Error occured. Code: 23000. Text: ' || reason, 'ok') AS tran_result
FROM judged
