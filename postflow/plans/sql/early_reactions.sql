WITH p AS (SELECT DISTINCT hash, fid, ts FROM posts),
r AS (SELECT target_hash, fid, reaction_type, min(ts) AS first_ts FROM reactions GROUP BY ALL)
SELECT p.hash, p.fid, p.ts,
       count(r.target_hash) FILTER (WHERE r.first_ts < p.ts + INTERVAL 1 HOUR) AS reactions_1h,
       count(r.target_hash) FILTER (WHERE r.first_ts < p.ts + INTERVAL 6 HOUR) AS reactions_6h,
       count(r.target_hash) FILTER (WHERE r.first_ts < p.ts + INTERVAL 24 HOUR) AS reactions_24h
FROM p LEFT JOIN r ON r.target_hash = p.hash
GROUP BY 1, 2, 3
