WITH friends AS (
    SELECT DISTINCT unnest([initiator_user_id, target_user_id]) AS user_id,
                    unnest([target_user_id, initiator_user_id]) AS friend_id
    FROM friend_requests
    WHERE status = 'approved' AND initiator_user_id <> target_user_id
)
SELECT f.user_id, f.friend_id, count(theirs.friend_id) AS n_mutual
FROM friends f
JOIN friends own ON own.user_id = f.friend_id
LEFT JOIN friends theirs ON theirs.user_id = f.user_id AND theirs.friend_id = own.friend_id
WHERE f.user_id < f.friend_id
GROUP BY f.user_id, f.friend_id
