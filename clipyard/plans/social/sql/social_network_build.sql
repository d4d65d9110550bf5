WITH approved AS (
    SELECT initiator_user_id AS a, target_user_id AS b
    FROM friend_requests
    WHERE status = 'approved' AND a <> b
      AND a IN (SELECT id FROM users) AND b IN (SELECT id FROM users)
),
friends AS (
    SELECT a AS user_id, b AS friend_id FROM approved UNION SELECT b, a FROM approved
),
leaders AS (
    SELECT user_id, friend_id, count(*) AS n
    FROM friends
    JOIN messages ON to_user_id = user_id AND from_user_id = friend_id
    GROUP BY user_id, friend_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, friend_id) = 1
),
likes AS (
    SELECT l.user_id AS giver, c.user_id AS receiver
    FROM like_calls l
    JOIN videos v ON v.id = l.video_id
    JOIN channels c ON c.id = v.channel_id
    WHERE giver IN (SELECT id FROM users) AND receiver IN (SELECT id FROM users)
    QUALIFY row_number() OVER (PARTITION BY giver, video_id ORDER BY call_id) = 1 AND NOT is_dislike
)
SELECT u.id AS user_id, gender, coalesce(birthday > DATE '2009-10-01', false) AS under_ten,
       (SELECT count(*) FROM friends f WHERE f.user_id = u.id) AS n_friends,
       friend_id AS top_friend_id, coalesce(n, 0) AS n_messages,
       (SELECT count(*) FROM likes WHERE giver = u.id) AS n_likes_given,
       (SELECT count(*) FROM likes WHERE receiver = u.id) AS n_likes_received
FROM users u
LEFT JOIN user_data d ON d.user_id = u.id
LEFT JOIN leaders t ON t.user_id = u.id
