WITH b AS (SELECT DISTINCT hash, ts FROM posts WHERE fid = 4242)
SELECT hash, 'not_tracked' AS issue, ts, CAST(NULL AS TIMESTAMP) AS posted_at
FROM b WHERE hash NOT IN (SELECT cast_hash FROM bot_casts)
UNION ALL
SELECT cast_hash, 'not_found', CAST(NULL AS TIMESTAMP), posted_at
FROM bot_casts WHERE cast_hash NOT IN (SELECT hash FROM b)
