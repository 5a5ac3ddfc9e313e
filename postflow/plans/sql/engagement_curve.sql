WITH p AS (SELECT DISTINCT hash, fid, ts, NULLIF(parent_hash, '<nil>') AS parent_hash FROM posts),
b AS (SELECT hash, ts FROM p WHERE fid = 4242),
dr AS (SELECT target_hash, fid, reaction_type, min(ts) AS ts FROM reactions GROUP BY ALL),
h AS (SELECT b.hash, b.ts, g.h FROM b, range(1, 73) AS g(h))
SELECT h.hash, CAST(h.h AS INTEGER) AS h,
       (SELECT count(*) FROM p r WHERE r.parent_hash = h.hash AND r.ts < h.ts + to_hours(h.h)) AS replies,
       (SELECT count(*) FROM dr WHERE dr.target_hash = h.hash AND dr.reaction_type = 1
           AND dr.ts < h.ts + to_hours(h.h)) AS likes,
       (SELECT count(*) FROM dr WHERE dr.target_hash = h.hash AND dr.reaction_type = 2
           AND dr.ts < h.ts + to_hours(h.h)) AS recasts
FROM h
