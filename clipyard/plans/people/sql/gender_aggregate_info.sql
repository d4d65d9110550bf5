SELECT gender, count(*) AS total
FROM user_data
GROUP BY gender
