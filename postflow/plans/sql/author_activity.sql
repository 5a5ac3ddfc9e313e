WITH p AS (SELECT DISTINCT hash, fid, ts, NULLIF(parent_hash, '<nil>') AS parent_hash FROM posts),
w AS (SELECT fid, count(*) AS n_posts, count(parent_hash) AS n_replies, min(ts) AS first_post_ts, max(ts) AS last_post_ts
      FROM p GROUP BY fid),
dr AS (SELECT DISTINCT target_hash, fid, reaction_type FROM reactions),
g AS (SELECT fid, count(*) AS given FROM dr GROUP BY fid),
rc AS (SELECT p.fid, count(*) AS received FROM dr JOIN p ON p.hash = dr.target_hash GROUP BY p.fid),
f AS (SELECT fid FROM w UNION SELECT fid FROM g)
SELECT f.fid, coalesce(n_posts, 0) AS n_posts, coalesce(n_replies, 0) AS n_replies, coalesce(given, 0) AS given,
       coalesce(received, 0) AS received, first_post_ts, last_post_ts
FROM f LEFT JOIN w USING (fid) LEFT JOIN g USING (fid) LEFT JOIN rc USING (fid)
