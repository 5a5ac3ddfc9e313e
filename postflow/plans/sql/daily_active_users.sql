WITH u AS (SELECT CAST(ts AS DATE) AS day, fid, 1 AS p, 0 AS r FROM posts
           UNION ALL SELECT CAST(ts AS DATE), fid, 0, 1 FROM reactions)
SELECT day, count(DISTINCT CASE WHEN p = 1 THEN fid END) AS posters,
       count(DISTINCT CASE WHEN r = 1 THEN fid END) AS reactors, count(DISTINCT fid) AS active
FROM u GROUP BY day
