WITH live AS (
    SELECT DISTINCT user_id, channel_id
    FROM channel_subscriptions
    WHERE user_id IS NOT NULL AND channel_id IS NOT NULL AND NOT is_unsubbed
),
sized AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS size FROM live QUALIFY size >= 5)
SELECT a.channel_id, b.channel_id AS other_channel_id,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a
JOIN sized b ON b.user_id = a.user_id AND b.channel_id > a.channel_id
GROUP BY a.channel_id, b.channel_id, a.size, b.size
HAVING 6 * count(*) >= a.size + b.size
