SELECT u.id AS user_id,
       (SELECT count(DISTINCT video_id) FROM like_calls t WHERE t.user_id = u.id) AS n_reacted,
       (SELECT count(*) FROM video_comments t WHERE t.user_id = u.id) AS n_comments,
       (SELECT count(DISTINCT channel_id) FROM channel_subscriptions t
        WHERE t.user_id = u.id AND NOT is_unsubbed) AS n_subscriptions,
       (SELECT count(*) FROM messages WHERE from_user_id = u.id) AS n_sent,
       (SELECT count(*) FROM messages WHERE to_user_id = u.id) AS n_received,
       greatest(
           (SELECT max(t.called_at) FROM like_calls t WHERE t.user_id = u.id),
           (SELECT max(t.created_at) FROM video_comments t WHERE t.user_id = u.id),
           (SELECT max(t.created_at) FROM messages t WHERE t.from_user_id = u.id)
       ) AS last_active_at
FROM users u
