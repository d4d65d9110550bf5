WITH live AS (
    SELECT DISTINCT user_id, channel_id
    FROM channel_subscriptions
    WHERE user_id IS NOT NULL AND channel_id IS NOT NULL AND NOT is_unsubbed
),
audience AS (
    SELECT channel_id, gender,
           CASE WHEN birthday <= DATE '2019-10-01'
                THEN 2019 - year(birthday) - (strftime(birthday, '%m%d') > '1001')::INT
           END AS age
    FROM live
    LEFT JOIN user_data USING (user_id)
)
SELECT channel_id, gender, (age // 10 * 10)::INT AS age_decade, count(*) AS n_subscribers,
       count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS audience_share
FROM audience
GROUP BY channel_id, gender, age_decade
