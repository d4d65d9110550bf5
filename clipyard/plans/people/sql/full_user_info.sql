SELECT p.user_id,
       coalesce(firstname || ' ', '') || '"' || username || '"'
           || coalesce(' ' || lastname, '') AS fullname,
       u.email, p.gender, p.birthday, p.country, p.hometown, p.bio, u.is_deleted
FROM users u
JOIN user_data p ON p.user_id = u.id
