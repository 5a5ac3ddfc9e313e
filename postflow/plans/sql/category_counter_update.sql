WITH l AS (SELECT strftime(date_trunc('hour', max(ts)) - to_hours(hour(max(ts)) % 2), '%Y-%m-%d-%H') AS tag FROM posts),
f AS (SELECT slice, hash, NULLIF(fid, '') AS fid, NULLIF(category, '') AS cat, NULLIF(topic, '') AS top
      FROM feature_rows, l WHERE slice = l.tag),
bad AS (
    SELECT count(*) AS n FROM f
    WHERE fid IS NULL OR TRY_CAST(fid AS DOUBLE) IS NULL
       OR (cat IS NOT NULL AND (TRY_CAST(cat AS DOUBLE) IS NULL OR TRY_CAST(cat AS DOUBLE) <> floor(TRY_CAST(cat AS DOUBLE))))
       OR (top IS NOT NULL AND (TRY_CAST(top AS DOUBLE) IS NULL OR TRY_CAST(top AS DOUBLE) <> floor(TRY_CAST(top AS DOUBLE))))),
d AS (SELECT CAST(CAST(cat AS DOUBLE) AS BIGINT) AS category, count(DISTINCT hash) AS n
      FROM f, bad WHERE bad.n = 0 AND cat IS NOT NULL GROUP BY 1)
SELECT a.action_id, a.count_channel, a.count_category,
       CASE WHEN d.category IS NULL THEN a.count_casts ELSE a.count_casts + d.n END AS count_casts
FROM scheduled_actions a LEFT JOIN d ON d.category = a.count_category
