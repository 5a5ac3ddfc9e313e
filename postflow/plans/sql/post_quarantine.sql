WITH raw AS (SELECT hash, count(*) AS n_rows FROM posts GROUP BY hash),
p AS (SELECT DISTINCT hash, ts, NULLIF(parent_hash, '<nil>') AS parent_hash, NULLIF(root_parent_url, '<nil>') AS url,
             ingested_at FROM posts)
SELECT hash, 'dangling_parent' AS issue, n_rows FROM p JOIN raw USING (hash)
WHERE parent_hash IS NOT NULL AND parent_hash NOT IN (SELECT hash FROM p)
UNION ALL
SELECT hash, 'unknown_channel', n_rows FROM p JOIN raw USING (hash)
WHERE url IS NOT NULL AND url NOT IN (SELECT url FROM channels)
UNION ALL
SELECT hash, 'redelivered', n_rows FROM raw WHERE n_rows > 1
UNION ALL
SELECT hash, 'late', n_rows FROM p JOIN raw USING (hash)
WHERE ingested_at >= (date_trunc('hour', ts) - to_hours(hour(ts) % 2) + INTERVAL 165 MINUTE) AT TIME ZONE 'UTC'
