SELECT video_id, count(*) AS n_rows
FROM like_calls
WHERE video_id IS NOT NULL
GROUP BY video_id
HAVING 1000 * count(*) >= (SELECT count(video_id) FROM like_calls)
