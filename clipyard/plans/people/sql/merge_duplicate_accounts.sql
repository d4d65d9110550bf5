WITH accounts AS (
    SELECT id, min(id) OVER same_email AS survivor, count(*) OVER same_email AS n_accounts
    FROM users
    WHERE email IS NOT NULL
    WINDOW same_email AS (PARTITION BY lower(email))
)
SELECT u.id AS user_id, u.email, s.n_accounts,
       (SELECT count(*) FROM channels t JOIN accounts a ON a.id = t.user_id
        WHERE a.survivor = u.id) AS n_channels,
       (SELECT count(*) FROM video_comments t JOIN accounts a ON a.id = t.user_id
        WHERE a.survivor = u.id) AS n_comments,
       (SELECT count(DISTINCT channel_id) FROM channel_subscriptions t
        JOIN accounts a ON a.id = t.user_id WHERE a.survivor = u.id) AS n_subscriptions
FROM users u
JOIN accounts s ON s.id = u.id
WHERE s.survivor = u.id AND s.n_accounts > 1
