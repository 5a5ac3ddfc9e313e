WITH p AS (SELECT DISTINCT hash, fid, ts, NULLIF(parent_hash, '<nil>') AS parent_hash FROM posts),
b AS (SELECT hash, date_trunc('hour', ts) - to_hours(hour(ts) % 2) + INTERVAL 74 HOUR AS cutoff FROM p WHERE fid = 4242)
SELECT b.hash,
       (SELECT count(DISTINCT r.hash) FROM p r WHERE r.parent_hash = b.hash AND r.ts < b.cutoff) AS num_replies,
       (SELECT count(DISTINCT x.fid) FROM reactions x
         WHERE x.target_hash = b.hash AND x.reaction_type = 1 AND x.ts < b.cutoff) AS num_likes,
       (SELECT count(DISTINCT x.fid) FROM reactions x
         WHERE x.target_hash = b.hash AND x.reaction_type = 2 AND x.ts < b.cutoff) AS num_recasts
FROM b
