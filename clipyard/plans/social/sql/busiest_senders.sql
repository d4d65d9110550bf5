SELECT from_user_id AS user_id, count(*) AS n_messages, count(body) AS n_bodies,
       max(created_at) AS last_sent_at,
       row_number() OVER (ORDER BY count(*) DESC, from_user_id) AS position
FROM messages
WHERE from_user_id IS NOT NULL
GROUP BY from_user_id
HAVING count(*) > 1
QUALIFY position <= 100
