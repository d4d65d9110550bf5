WITH RECURSIVE removed (id, cause_id, n_hops) AS (
    SELECT id, id, 0 FROM video_comments WHERE is_deleted
    UNION ALL
    SELECT c.id, r.cause_id, r.n_hops + 1
    FROM removed r
    JOIN video_comments c ON c.parent_comment = r.id
    WHERE c.is_deleted IS NOT TRUE
)
SELECT id, cause_id, n_hops
FROM removed
