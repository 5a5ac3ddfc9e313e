WITH p AS (SELECT DISTINCT ON (hash) hash, ts, embeds FROM posts),
e AS (SELECT hash, CAST(ts AS DATE) AS day, unnest(embeds) AS url FROM p)
SELECT day, lower(regexp_extract(url, '://([^/?]*)', 1)) AS host, count(DISTINCT hash) AS n_posts, count(*) AS n_embeds
FROM e
WHERE strpos(url, '://') > 0
GROUP BY 1, 2
