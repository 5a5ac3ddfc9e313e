WITH m AS (SELECT max(ts) AS a FROM posts),
c AS (SELECT fid, count(DISTINCT hash) AS n_posts FROM posts, m
      WHERE ts >= a - INTERVAL 24 HOUR AND ts < a AND fid <> 4242 AND fid NOT IN (SELECT fid FROM profiles)
      GROUP BY fid),
t AS (SELECT *, row_number() OVER (ORDER BY n_posts DESC, fid) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, t.fid, n_posts, (SELECT min(ts) FROM posts x WHERE x.fid = t.fid) AS first_ts
FROM t WHERE rank <= 5
