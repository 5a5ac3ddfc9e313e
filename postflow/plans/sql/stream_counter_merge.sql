WITH p AS (
    SELECT DISTINCT hash, NULLIF(root_parent_url, '<nil>') AS url
    FROM posts
    WHERE ingested_at < (date_trunc('hour', ts) - to_hours(hour(ts) % 2) + INTERVAL 165 MINUTE) AT TIME ZONE 'UTC'),
ch AS (SELECT c.id, count(*) AS n FROM p JOIN channels c ON c.url = p.url GROUP BY c.id),
pushed AS (
    WITH f AS (SELECT slice, hash, NULLIF(fid, '') AS fid, NULLIF(category, '') AS cat, NULLIF(topic, '') AS top FROM feature_rows),
    bad AS (
        SELECT DISTINCT slice FROM f
        WHERE fid IS NULL OR TRY_CAST(fid AS DOUBLE) IS NULL
           OR (cat IS NOT NULL AND (TRY_CAST(cat AS DOUBLE) IS NULL OR TRY_CAST(cat AS DOUBLE) <> floor(TRY_CAST(cat AS DOUBLE))))
           OR (top IS NOT NULL AND (TRY_CAST(top AS DOUBLE) IS NULL OR TRY_CAST(top AS DOUBLE) <> floor(TRY_CAST(top AS DOUBLE)))))
    SELECT slice, hash, CAST(CAST(cat AS DOUBLE) AS BIGINT) AS category FROM f WHERE slice NOT IN (SELECT slice FROM bad)),
cat AS (SELECT category, CAST(sum(n) AS BIGINT) AS n FROM (SELECT slice, category, count(DISTINCT hash) AS n FROM pushed
                                          WHERE category IS NOT NULL GROUP BY 1, 2) GROUP BY category)
SELECT a.action_id, a.count_casts + coalesce(ch.n, 0) + coalesce(cat.n, 0) AS count_casts
FROM scheduled_actions a
LEFT JOIN ch ON ch.id = a.count_channel
LEFT JOIN cat ON cat.category = a.count_category
