SELECT id, user_id, video_id, parent_comment, updated_at, is_deleted
FROM video_comments
WHERE (is_deleted AND updated_at < TIMESTAMP '2019-07-01') IS NOT TRUE
