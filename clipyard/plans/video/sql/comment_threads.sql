WITH RECURSIVE threads (id, root_id, depth) AS (
    SELECT c.id, c.id, 0
    FROM video_comments c
    ANTI JOIN video_comments parent ON parent.id = c.parent_comment
    UNION ALL
    SELECT c.id, t.root_id, t.depth + 1
    FROM threads t
    JOIN video_comments c ON c.parent_comment = t.id
)
SELECT id, root_id, depth
FROM video_comments
LEFT JOIN threads USING (id)
