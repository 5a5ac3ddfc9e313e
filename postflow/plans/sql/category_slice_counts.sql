WITH pushed AS (
    WITH f AS (SELECT slice, hash, NULLIF(fid, '') AS fid, NULLIF(category, '') AS cat, NULLIF(topic, '') AS top FROM feature_rows),
    bad AS (
        SELECT DISTINCT slice FROM f
        WHERE fid IS NULL OR TRY_CAST(fid AS DOUBLE) IS NULL
           OR (cat IS NOT NULL AND (TRY_CAST(cat AS DOUBLE) IS NULL OR TRY_CAST(cat AS DOUBLE) <> floor(TRY_CAST(cat AS DOUBLE))))
           OR (top IS NOT NULL AND (TRY_CAST(top AS DOUBLE) IS NULL OR TRY_CAST(top AS DOUBLE) <> floor(TRY_CAST(top AS DOUBLE)))))
    SELECT slice, hash, CAST(CAST(cat AS DOUBLE) AS BIGINT) AS category FROM f WHERE slice NOT IN (SELECT slice FROM bad))
SELECT slice, category, count(DISTINCT hash) AS num_casts
FROM pushed
WHERE category IS NOT NULL
GROUP BY 1, 2
