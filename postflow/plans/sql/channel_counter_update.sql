WITH l AS (SELECT date_trunc('hour', max(ts)) - to_hours(hour(max(ts)) % 2) AS s FROM posts),
p AS (SELECT DISTINCT hash, NULLIF(root_parent_url, '<nil>') AS url FROM posts, l WHERE ts >= l.s AND ts < l.s + INTERVAL 2 HOUR),
d AS (SELECT c.id, count(*) AS n FROM p JOIN channels c ON c.url = p.url GROUP BY c.id)
SELECT a.action_id, a.count_channel, a.count_category,
       CASE WHEN d.id IS NULL THEN a.count_casts ELSE a.count_casts + d.n END AS count_casts
FROM scheduled_actions a LEFT JOIN d ON d.id = a.count_channel
