WITH friends AS (
    SELECT DISTINCT unnest([initiator_user_id, target_user_id]) AS user_id,
                    unnest([target_user_id, initiator_user_id]) AS friend_id
    FROM friend_requests
    WHERE status = 'approved' AND initiator_user_id <> target_user_id
)
SELECT f.user_id, f.friend_id, count(*) AS n_messages, u.firstname, u.lastname, u.email
FROM messages m
JOIN friends f ON f.user_id = m.to_user_id AND f.friend_id = m.from_user_id
JOIN users u ON u.id = f.friend_id
GROUP BY f.user_id, f.friend_id, u.firstname, u.lastname, u.email
QUALIFY row_number() OVER (PARTITION BY f.user_id ORDER BY count(*) DESC, f.friend_id) = 1
