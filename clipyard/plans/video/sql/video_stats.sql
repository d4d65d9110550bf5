WITH commented AS (SELECT video_id, count(*) AS comment_count FROM video_comments GROUP BY video_id)
SELECT video_id, video_name, viewcount, likes_count, comment_count
FROM commented
JOIN videos ON id = video_id
