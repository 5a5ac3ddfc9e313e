WITH r AS (SELECT target_hash, fid, reaction_type, min(ts) AS first_ts FROM reactions GROUP BY ALL),
p AS (SELECT hash, min(ts) AS ts FROM posts GROUP BY hash)
SELECT target_hash, fid, reaction_type, 'unknown_target' AS issue FROM r WHERE target_hash NOT IN (SELECT hash FROM p)
UNION ALL
SELECT r.target_hash, r.fid, r.reaction_type, 'before_post' FROM r JOIN p ON p.hash = r.target_hash WHERE r.first_ts < p.ts
UNION ALL
SELECT target_hash, fid, reaction_type, 'bad_type' FROM r WHERE reaction_type NOT IN (1, 2)
