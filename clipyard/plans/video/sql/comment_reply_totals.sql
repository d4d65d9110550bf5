WITH RECURSIVE below (ancestor_id, id, parent_comment) AS (
    SELECT parent_comment, id, parent_comment FROM video_comments WHERE parent_comment IS NOT NULL
    UNION
    SELECT b.ancestor_id, c.id, c.parent_comment
    FROM below b
    JOIN video_comments c ON c.parent_comment = b.id
),
totals AS (
    SELECT c.id, count(*) FILTER (b.id = c.id) > 0 AS on_ring,
           count(*) FILTER (b.parent_comment = c.id) AS direct, count(b.id) AS total
    FROM video_comments c
    LEFT JOIN below b ON b.ancestor_id = c.id
    GROUP BY c.id
)
SELECT id, if(on_ring, NULL, direct) AS n_direct, if(on_ring, NULL, total) AS n_total
FROM totals
