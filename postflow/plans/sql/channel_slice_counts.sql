SELECT date_trunc('hour', ts) - to_hours(hour(ts) % 2) AS slice_start,
       NULLIF(root_parent_url, '<nil>') AS channel,
       count(DISTINCT hash) AS num_casts
FROM posts
WHERE NULLIF(root_parent_url, '<nil>') IS NOT NULL
GROUP BY 1, 2
