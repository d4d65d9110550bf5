WITH friends AS (
    SELECT DISTINCT unnest([initiator_user_id, target_user_id]) AS user_id,
                    unnest([target_user_id, initiator_user_id]) AS friend_id
    FROM friend_requests
    WHERE status = 'approved' AND initiator_user_id <> target_user_id
)
SELECT user_id, friend_id
FROM friends
