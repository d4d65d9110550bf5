WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthday_at, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?')
                 AND birthday_at NOT LIKE '%0000%'
                THEN try_strptime(birthday_at, '%d.%m.%Y %H:%M')
           END AS born
    FROM users
)
SELECT dayname(TRY_CAST(strftime(born, '2019-%m-%d') AS DATE)) AS day_name,
       count(born) AS n_birthdays
FROM parsed
GROUP BY day_name
