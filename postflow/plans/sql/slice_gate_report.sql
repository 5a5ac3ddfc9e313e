WITH c AS (SELECT date_trunc('hour', ts) - to_hours(hour(ts) % 2) AS s, count(DISTINCT hash) AS n FROM posts GROUP BY 1),
g AS (SELECT unnest(generate_series((SELECT min(s) FROM c), (SELECT max(s) FROM c), INTERVAL 2 HOUR)) AS s)
SELECT g.s AS slice_start, strftime(g.s, '%Y-%m-%d-%H') AS tag, coalesce(c.n, 0) AS n_posts, coalesce(c.n, 0) >= 1000 AS passed
FROM g LEFT JOIN c USING (s)
