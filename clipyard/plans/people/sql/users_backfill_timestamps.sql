SELECT id,
       coalesce(created_at, TIMESTAMP '2019-10-01 12:00:00') AS created_at,
       coalesce(updated_at, TIMESTAMP '2019-10-01 12:00:00') AS updated_at
FROM users
