WITH judged AS (
    SELECT created_at::DATE AS message_date, body,
           (created_at < TIMESTAMP '2019-02-01 12:00:00') IS TRUE AS deleted,
           (created_at >= TIMESTAMP '2019-09-01' AND body IS NOT NULL
            AND from_user_id IN (SELECT id FROM users WHERE is_deleted)) IS TRUE AS cleared
    FROM messages
)
SELECT message_date, count(*) AS n_before,
       count(*) FILTER (deleted) AS n_deleted,
       count(*) FILTER (cleared) AS n_cleared,
       count(*) FILTER (NOT deleted) AS n_after,
       count(body) FILTER (NOT deleted AND NOT cleared) AS n_bodies,
       bool_or(deleted OR cleared) AS files_changed
FROM judged
GROUP BY message_date
