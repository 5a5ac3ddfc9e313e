SELECT slice_start, channel, count(DISTINCT hash) AS num_casts
FROM (SELECT hash, NULLIF(root_parent_url, '<nil>') AS channel, ingested_at,
             date_trunc('hour', ts) - to_hours(hour(ts) % 2) AS slice_start FROM posts)
WHERE channel IS NOT NULL AND ingested_at < (slice_start + INTERVAL 165 MINUTE) AT TIME ZONE 'UTC'
GROUP BY 1, 2
