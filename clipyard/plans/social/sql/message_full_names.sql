WITH full_names AS (
    SELECT id,
           coalesce(firstname || ' ', '') || '"' || username || '"'
               || coalesce(' ' || lastname, '') AS name
    FROM users
)
SELECT m.id, sender.name AS from_name, recipient.name AS to_name
FROM messages m
LEFT JOIN full_names sender ON sender.id = m.from_user_id
LEFT JOIN full_names recipient ON recipient.id = m.to_user_id
