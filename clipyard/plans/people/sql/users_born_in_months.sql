SELECT id, username, month_of_birth
FROM users
WHERE regexp_full_match(month_of_birth, '[Mm][Aa][Yy]|[Aa][Uu][Gg][Uu][Ss][Tt]')
