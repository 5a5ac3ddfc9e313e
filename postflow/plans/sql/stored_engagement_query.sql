WITH mine AS (SELECT DISTINCT hash FROM posts WHERE fid = 4242)
SELECT m.hash,
       (SELECT count(DISTINCT p.hash) FROM posts p WHERE p.parent_hash = m.hash) AS num_replies,
       (SELECT count(DISTINCT r.fid) FROM reactions r WHERE r.target_hash = m.hash AND r.reaction_type = 1
          AND r.ts < (SELECT date_trunc('hour', max(ts)) + INTERVAL 1 HOUR FROM posts)) AS num_likes,
       (SELECT count(DISTINCT r.fid) FROM reactions r WHERE r.target_hash = m.hash AND r.reaction_type = 2
          AND r.ts < (SELECT date_trunc('hour', max(ts)) + INTERVAL 1 HOUR FROM posts)) AS num_recasts
FROM mine m
