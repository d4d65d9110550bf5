SELECT channels.id AS channel_id, channel_name,
       coalesce(firstname || ' ', '') || '"' || username || '"' || coalesce(' ' || lastname, '')
           AS owner_name
FROM channels
LEFT JOIN users ON users.id = channels.user_id
