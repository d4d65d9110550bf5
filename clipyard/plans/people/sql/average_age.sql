WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(birthday_at, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d?')
                 AND birthday_at NOT LIKE '%0000%'
                THEN try_strptime(birthday_at, '%d.%m.%Y %H:%M')
           END AS born
    FROM users
),
ages AS (
    SELECT born,
           CASE WHEN born <= TIMESTAMP '2019-10-01 12:00:00'
                THEN 2019 - year(born) - (strftime(born, '%m%d%H%M') > '10011200')::INT
                ELSE 2019 - year(born) + (strftime(born, '%m%d%H%M') < '10011200')::INT
           END AS age
    FROM parsed
)
SELECT count(born) AS n_users,
       floor(avg(year(born)) + 0.5)::INT AS average_year,
       avg(age) AS average_age
FROM ages
