WITH p AS (SELECT DISTINCT hash, fid, ts, NULLIF(parent_hash, '<nil>') AS parent_hash FROM posts),
run AS (SELECT date_trunc('hour', max(ts)) - to_hours(hour(max(ts)) % 2) + INTERVAL 74 HOUR AS l FROM p WHERE fid = 4242),
cohort AS (SELECT hash, run.l FROM p, run WHERE fid = 4242 AND ts >= run.l - INTERVAL 74 HOUR AND ts < run.l - INTERVAL 72 HOUR),
m AS (
    SELECT c.hash,
           (SELECT count(DISTINCT r.hash) FROM p r WHERE r.parent_hash = c.hash AND r.ts < c.l) AS num_replies,
           (SELECT count(DISTINCT x.fid) FROM reactions x WHERE x.target_hash = c.hash AND x.reaction_type = 1 AND x.ts < c.l) AS num_likes,
           (SELECT count(DISTINCT x.fid) FROM reactions x WHERE x.target_hash = c.hash AND x.reaction_type = 2 AND x.ts < c.l) AS num_recasts
    FROM cohort c)
SELECT b.cast_hash, b.posted_at,
       CASE WHEN m.hash IS NULL THEN b.num_replies ELSE m.num_replies END AS num_replies,
       CASE WHEN m.hash IS NULL THEN b.num_likes ELSE m.num_likes END AS num_likes,
       CASE WHEN m.hash IS NULL THEN b.num_recasts ELSE m.num_recasts END AS num_recasts
FROM bot_casts b LEFT JOIN m ON m.hash = b.cast_hash
