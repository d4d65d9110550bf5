WITH referrals (table_name, column_name, id) AS (
    SELECT 'messages', 'from_user_id', from_user_id FROM messages
    UNION ALL SELECT 'messages', 'to_user_id', to_user_id FROM messages
    UNION ALL SELECT 'friend_requests', 'initiator_user_id', initiator_user_id FROM friend_requests
    UNION ALL SELECT 'friend_requests', 'target_user_id', target_user_id FROM friend_requests
)
SELECT table_name, column_name, id AS missing_id, count(*) AS n_references
FROM referrals
ANTI JOIN users USING (id)
WHERE id IS NOT NULL
GROUP BY table_name, column_name, id
