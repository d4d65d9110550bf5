SELECT user_id, channel_id, created_at, is_unsubbed, unsubbed_at
FROM channel_subscriptions
WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, channel_id
    ORDER BY created_at DESC NULLS LAST, is_unsubbed DESC NULLS LAST, unsubbed_at DESC NULLS LAST
) = 1
