WITH p AS (SELECT DISTINCT hash, ts, NULLIF(root_parent_url, '<nil>') AS url FROM posts),
w AS (SELECT c.id AS channel_id, CAST(date_trunc('week', p.ts) AS DATE) AS week, count(*) AS n
      FROM p JOIN channels c ON c.url = p.url GROUP BY 1, 2)
SELECT a.channel_id, a.week, a.n AS n_posts, coalesce(b.n, 0) AS prev_posts, a.n - coalesce(b.n, 0) AS change
FROM w a LEFT JOIN w b ON b.channel_id = a.channel_id AND b.week = CAST(a.week - INTERVAL 7 DAY AS DATE)
