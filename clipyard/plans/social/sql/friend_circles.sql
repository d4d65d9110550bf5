WITH RECURSIVE friends AS (
    SELECT DISTINCT unnest([initiator_user_id, target_user_id]) AS user_id,
                    unnest([target_user_id, initiator_user_id]) AS friend_id
    FROM friend_requests
    WHERE status = 'approved' AND initiator_user_id <> target_user_id
),
circles (user_id, circle_id) USING KEY (user_id) AS (
    SELECT id, id FROM users
    UNION ALL
    SELECT f.friend_id, min(changed.circle_id)
    FROM circles changed
    JOIN friends f ON f.user_id = changed.user_id
    JOIN recurring.circles known ON known.user_id = f.friend_id
    WHERE changed.circle_id < known.circle_id
    GROUP BY f.friend_id
)
SELECT user_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size
FROM circles
