WITH p AS (SELECT DISTINCT hash, ts FROM posts),
dr AS (SELECT target_hash, fid, reaction_type, min(ts) AS ts FROM reactions GROUP BY ALL),
lastp AS (SELECT date_trunc('hour', max(ts)) AS lh FROM posts),
c AS (SELECT p.hash, date_trunc('hour', p.ts) + INTERVAL 1 HOUR AS hour FROM p, lastp
      WHERE date_trunc('hour', p.ts) + INTERVAL 1 HOUR <= lastp.lh),
s AS (SELECT c.hour, c.hash, count(dr.target_hash) AS score
      FROM c LEFT JOIN dr ON dr.target_hash = c.hash AND dr.ts < c.hour GROUP BY 1, 2)
SELECT hour, CAST(rank AS INTEGER) AS rank, hash, score
FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY score DESC, hash) AS rank FROM s)
WHERE rank <= 10
