WITH updated AS (
    SELECT *, CASE WHEN NOT is_deleted THEN lower(trim(email, ' ')) ELSE email END AS new_email
    FROM users
)
SELECT id, new_email AS email, new_email IS DISTINCT FROM u.email AS changed,
       CASE WHEN changed THEN TIMESTAMP '2019-10-01 12:00:00' ELSE u.updated_at END AS updated_at
FROM updated u
