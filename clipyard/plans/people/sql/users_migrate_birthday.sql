WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthday_at, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?')
                 AND birthday_at NOT LIKE '%0000%'
                THEN try_strptime(birthday_at, '%d.%m.%Y %H:%M')
           END AS born
    FROM users
)
SELECT id, username, born AS birthday_at, p.birthday_at IS NOT NULL AND born IS NULL AS unparsed
FROM parsed p
