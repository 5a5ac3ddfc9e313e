WITH p AS (SELECT DISTINCT hash, fid, ts FROM posts),
clock AS (SELECT date_trunc('hour', max(ts)) - to_hours(hour(max(ts)) % 2) AS c FROM posts),
due AS (
    SELECT hash, date_trunc('hour', ts) - to_hours(hour(ts) % 2) + INTERVAL 74 HOUR AS run_at
    FROM p, clock
    WHERE fid = 4242 AND date_trunc('hour', ts) - to_hours(hour(ts) % 2) + INTERVAL 74 HOUR <= clock.c),
m AS (
    SELECT d.hash,
           (SELECT count(DISTINCT r.hash) FROM posts r
             WHERE NULLIF(r.parent_hash, '<nil>') = d.hash AND r.ts < d.run_at
               AND r.ingested_at < (d.run_at + INTERVAL 45 MINUTE) AT TIME ZONE 'UTC') AS num_replies,
           (SELECT count(DISTINCT x.fid) FROM reactions x
             WHERE x.target_hash = d.hash AND x.reaction_type = 1 AND x.ts < d.run_at
               AND x.ingested_at < (d.run_at + INTERVAL 45 MINUTE) AT TIME ZONE 'UTC') AS num_likes,
           (SELECT count(DISTINCT x.fid) FROM reactions x
             WHERE x.target_hash = d.hash AND x.reaction_type = 2 AND x.ts < d.run_at
               AND x.ingested_at < (d.run_at + INTERVAL 45 MINUTE) AT TIME ZONE 'UTC') AS num_recasts
    FROM due d)
SELECT b.cast_hash, b.posted_at,
       CASE WHEN m.hash IS NULL THEN b.num_replies ELSE m.num_replies END AS num_replies,
       CASE WHEN m.hash IS NULL THEN b.num_likes ELSE m.num_likes END AS num_likes,
       CASE WHEN m.hash IS NULL THEN b.num_recasts ELSE m.num_recasts END AS num_recasts
FROM bot_casts b LEFT JOIN m ON m.hash = b.cast_hash
