WITH l AS (SELECT date_trunc('hour', max(ts)) - to_hours(hour(max(ts)) % 2) AS s FROM posts),
p AS (SELECT DISTINCT hash, NULLIF(root_parent_url, '<nil>') AS url FROM posts, l WHERE ts >= l.s AND ts < l.s + INTERVAL 2 HOUR),
ch AS (SELECT c.id, count(*) AS n FROM p JOIN channels c ON c.url = p.url GROUP BY c.id),
f AS (SELECT slice, hash, NULLIF(fid, '') AS fid, NULLIF(category, '') AS cat, NULLIF(topic, '') AS top
      FROM feature_rows, l WHERE slice = strftime(l.s, '%Y-%m-%d-%H')),
bad AS (
    SELECT count(*) AS n FROM f
    WHERE fid IS NULL OR TRY_CAST(fid AS DOUBLE) IS NULL
       OR (cat IS NOT NULL AND (TRY_CAST(cat AS DOUBLE) IS NULL OR TRY_CAST(cat AS DOUBLE) <> floor(TRY_CAST(cat AS DOUBLE))))
       OR (top IS NOT NULL AND (TRY_CAST(top AS DOUBLE) IS NULL OR TRY_CAST(top AS DOUBLE) <> floor(TRY_CAST(top AS DOUBLE))))),
cat AS (SELECT CAST(CAST(cat AS DOUBLE) AS BIGINT) AS category, count(DISTINCT hash) AS n
        FROM f, bad WHERE bad.n = 0 AND cat IS NOT NULL GROUP BY 1)
SELECT a.action_id, a.count_channel, a.count_category,
       CASE WHEN cat.category IS NULL THEN (CASE WHEN ch.id IS NULL THEN a.count_casts ELSE a.count_casts + ch.n END)
            ELSE (CASE WHEN ch.id IS NULL THEN a.count_casts ELSE a.count_casts + ch.n END) + cat.n END AS count_casts
FROM scheduled_actions a
LEFT JOIN ch ON ch.id = a.count_channel
LEFT JOIN cat ON cat.category = a.count_category
