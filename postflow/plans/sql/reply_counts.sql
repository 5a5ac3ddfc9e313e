WITH p AS (SELECT DISTINCT hash, fid, ts, NULLIF(parent_hash, '<nil>') AS parent_hash FROM posts)
SELECT r.parent_hash,
       count(*) AS n_replies,
       count(DISTINCT r.fid) AS n_repliers,
       min(r.ts) AS first_reply_ts,
       bool_or(k.hash IS NOT NULL) AS known
FROM p r
LEFT JOIN (SELECT DISTINCT hash FROM p) k ON k.hash = r.parent_hash
WHERE r.parent_hash IS NOT NULL
GROUP BY r.parent_hash
