WITH pushed AS (
    WITH f AS (SELECT slice, hash, NULLIF(fid, '') AS fid, NULLIF(category, '') AS cat, NULLIF(topic, '') AS top FROM feature_rows),
    bad AS (
        SELECT DISTINCT slice FROM f
        WHERE fid IS NULL OR TRY_CAST(fid AS DOUBLE) IS NULL
           OR (cat IS NOT NULL AND (TRY_CAST(cat AS DOUBLE) IS NULL OR TRY_CAST(cat AS DOUBLE) <> floor(TRY_CAST(cat AS DOUBLE))))
           OR (top IS NOT NULL AND (TRY_CAST(top AS DOUBLE) IS NULL OR TRY_CAST(top AS DOUBLE) <> floor(TRY_CAST(top AS DOUBLE)))))
    SELECT slice, hash, CAST(CAST(cat AS DOUBLE) AS BIGINT) AS category FROM f WHERE slice NOT IN (SELECT slice FROM bad)),
counts AS (SELECT slice, category, count(DISTINCT hash) AS num_casts FROM pushed WHERE category IS NOT NULL GROUP BY 1, 2),
daily AS (SELECT category, CAST(strptime(slice, '%Y-%m-%d-%H') AS DATE) AS day, CAST(sum(num_casts) AS BIGINT) AS n FROM counts GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
grid AS (SELECT c.category, d.day FROM (SELECT DISTINCT category FROM daily) c, days d),
filled AS (SELECT g.category, g.day, CAST(coalesce(daily.n, 0) AS BIGINT) AS n_posts FROM grid g LEFT JOIN daily USING (category, day))
SELECT category, day, n_posts,
       sum(n_posts) OVER (PARTITION BY category ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg7
FROM filled
