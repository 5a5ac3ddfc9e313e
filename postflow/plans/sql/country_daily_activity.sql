WITH cur AS (
    SELECT fid, NULLIF(upper(trim(country_code)), '') AS country
    FROM (SELECT *, row_number() OVER (PARTITION BY fid ORDER BY snapshot_at DESC, follower_count DESC, username) AS rn
          FROM profiles)
    WHERE rn = 1),
p AS (SELECT DISTINCT hash, fid, ts FROM posts)
SELECT CAST(ts AS DATE) AS day, cur.country, count(*) AS n_posts, count(DISTINCT p.fid) AS authors
FROM p LEFT JOIN cur USING (fid)
GROUP BY 1, 2
