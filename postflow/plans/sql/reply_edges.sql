WITH p AS (SELECT DISTINCT hash, fid, ts, NULLIF(parent_hash, '<nil>') AS parent_hash FROM posts)
SELECT r.fid, q.fid AS parent_fid, count(*) AS n_replies, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM p r JOIN p q ON q.hash = r.parent_hash
GROUP BY 1, 2
