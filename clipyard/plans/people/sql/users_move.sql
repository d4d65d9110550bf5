SELECT id, username AS name, CASE WHEN is_deleted THEN 'destination' ELSE 'source' END AS location
FROM users
