SELECT u.id AS user_id,
       count(c.id) AS n_matches,
       CASE count(c.id) WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'ambiguous' END AS lookup_state,
       CASE count(c.id) WHEN 1 THEN min(c.channel_name) END AS channel_name
FROM users u
LEFT JOIN channels c ON c.user_id = u.id
GROUP BY u.id
