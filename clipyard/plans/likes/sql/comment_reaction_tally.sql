SELECT c.id AS comment_id, c.video_id,
       count(DISTINCT l.user_id) FILTER (NOT l.is_dislike) AS n_likes,
       count(DISTINCT l.user_id) FILTER (l.is_dislike) AS n_dislikes,
       count(DISTINCT l.user_id) AS n_users
FROM video_comments c
LEFT JOIN comment_likes l ON l.comment_id = c.id
GROUP BY c.id, c.video_id
