WITH tallies AS (
    SELECT c.video_id, c.id AS comment_id,
           count(DISTINCT l.user_id) FILTER (NOT l.is_dislike) AS n_likes,
           count(DISTINCT l.user_id) FILTER (l.is_dislike) AS n_dislikes
    FROM video_comments c
    LEFT JOIN comment_likes l ON l.comment_id = c.id
    WHERE c.video_id IS NOT NULL
    GROUP BY c.video_id, c.id
)
SELECT *,
       row_number() OVER (
           PARTITION BY video_id ORDER BY n_likes - n_dislikes DESC, comment_id
       ) AS position
FROM tallies
QUALIFY position <= 3
