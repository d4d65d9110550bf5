WITH RECURSIVE friends AS (
    SELECT DISTINCT unnest([initiator_user_id, target_user_id]) AS user_id,
                    unnest([target_user_id, initiator_user_id]) AS friend_id
    FROM friend_requests
    WHERE status = 'approved' AND initiator_user_id <> target_user_id
),
reached (user_id, distance, via_id) USING KEY (user_id) AS (
    SELECT id, 0, NULL::BIGINT FROM users WHERE id = (SELECT min(id) FROM users)
    UNION ALL
    SELECT f.friend_id, min(frontier.distance) + 1, min(frontier.user_id)
    FROM reached frontier
    JOIN friends f ON f.user_id = frontier.user_id
    JOIN users u ON u.id = f.friend_id
    LEFT JOIN recurring.reached known ON known.user_id = f.friend_id
    WHERE known.user_id IS NULL
    GROUP BY f.friend_id
)
SELECT user_id, distance, via_id
FROM reached
