WITH f AS (SELECT slice, NULLIF(fid, '') AS fid, NULLIF(category, '') AS cat, NULLIF(topic, '') AS top FROM feature_rows),
x AS (
    SELECT slice,
           fid IS NULL AS null_fid,
           (TRY_CAST(cat AS DOUBLE) IS NOT NULL AND TRY_CAST(cat AS DOUBLE) <> floor(TRY_CAST(cat AS DOUBLE)))
             OR (TRY_CAST(top AS DOUBLE) IS NOT NULL AND TRY_CAST(top AS DOUBLE) <> floor(TRY_CAST(top AS DOUBLE))) AS fractional,
           (fid IS NOT NULL AND TRY_CAST(fid AS DOUBLE) IS NULL)
             OR (cat IS NOT NULL AND TRY_CAST(cat AS DOUBLE) IS NULL)
             OR (top IS NOT NULL AND TRY_CAST(top AS DOUBLE) IS NULL) AS bad_text
    FROM f)
SELECT slice, count(*) AS n_rows, CAST(count_if(null_fid) AS BIGINT) AS null_fid, CAST(count_if(fractional) AS BIGINT) AS fractional,
       CAST(count_if(bad_text) AS BIGINT) AS bad_text
FROM x
GROUP BY slice
HAVING count_if(null_fid) + count_if(fractional) + count_if(bad_text) > 0
