WITH spells AS (
    SELECT DISTINCT *
    FROM channel_subscriptions
    WHERE user_id IS NOT NULL AND channel_id IS NOT NULL AND created_at IS NOT NULL
),
moves (channel_id, moved_at, gained, lost) AS (
    SELECT channel_id, created_at, 1, 0 FROM spells
    UNION ALL
    SELECT channel_id, if(unsubbed_at >= created_at, unsubbed_at, created_at), 0, 1
    FROM spells
    WHERE is_unsubbed
),
monthly AS (
    SELECT channel_id, date_trunc('month', moved_at)::DATE AS month_start,
           sum(gained)::BIGINT AS n_gained, sum(lost)::BIGINT AS n_lost
    FROM moves
    GROUP BY channel_id, month_start
)
SELECT *,
       (sum(n_gained - n_lost) OVER (PARTITION BY channel_id ORDER BY month_start))::BIGINT
           AS n_held
FROM monthly
