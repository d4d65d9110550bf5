WITH shaped AS (
    SELECT id, birthday_at,
           CASE WHEN regexp_full_match(birthday_at, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?') THEN 'dotted'
                WHEN regexp_full_match(birthday_at, '\d\d?/\d\d?/\d{4}') THEN 'slashed'
                WHEN regexp_full_match(birthday_at, '\d{4}-\d\d-\d\d') THEN 'iso'
           END AS shape
    FROM users
),
parsed AS (
    SELECT *,
           CASE WHEN shape IS NOT NULL AND birthday_at NOT LIKE '%0000%'
                THEN try_strptime(birthday_at, ['%d.%m.%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d'])::DATE
           END AS birthday
    FROM shaped
)
SELECT id, birthday,
       CASE WHEN birthday_at IS NULL THEN 'missing'
            WHEN birthday IS NULL THEN 'invalid'
            ELSE shape
       END AS notation
FROM parsed
