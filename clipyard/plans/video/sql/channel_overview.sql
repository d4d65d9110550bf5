SELECT c.id AS channel_id, c.channel_name,
       (SELECT count(*) FROM videos v WHERE v.channel_id = c.id) AS n_videos,
       (SELECT coalesce(sum(viewcount), 0)::BIGINT FROM videos v
        WHERE v.channel_id = c.id) AS total_views,
       (SELECT count(DISTINCT s.user_id) FROM channel_subscriptions s
        WHERE s.channel_id = c.id AND NOT s.is_unsubbed) AS n_subscribers,
       (SELECT count(*) FROM video_comments t JOIN videos v ON v.id = t.video_id
        WHERE v.channel_id = c.id) AS n_comments,
       (SELECT count(DISTINCT (t.user_id, t.video_id)) FROM like_calls t
        JOIN videos v ON v.id = t.video_id
        WHERE v.channel_id = c.id AND t.user_id IS NOT NULL) AS n_reactions,
       (SELECT max(v.created_at) FROM videos v WHERE v.channel_id = c.id) AS last_upload_at
FROM channels c
