-- With a gate of one post (min_rows = 1).
WITH p AS (SELECT DISTINCT hash, fid, ts, NULLIF(root_parent_url, '<nil>') AS url,
                  date_trunc('hour', ts) - to_hours(hour(ts) % 2) AS s FROM posts),
grid AS (SELECT unnest(generate_series(min(s), max(s), INTERVAL 2 HOUR)) AS s FROM p),
n AS (SELECT s, count(DISTINCT hash) AS n_posts FROM p GROUP BY s),
f AS (SELECT slice, hash, NULLIF(fid, '') AS fid, NULLIF(category, '') AS cat, NULLIF(topic, '') AS top FROM feature_rows),
pushed AS (
    SELECT slice, count(*) AS n_rows,
           count(*) FILTER (fid IS NULL OR TRY_CAST(fid AS DOUBLE) IS NULL
               OR (cat IS NOT NULL AND (TRY_CAST(cat AS DOUBLE) IS NULL OR TRY_CAST(cat AS DOUBLE) <> floor(TRY_CAST(cat AS DOUBLE))))
               OR (top IS NOT NULL AND (TRY_CAST(top AS DOUBLE) IS NULL OR TRY_CAST(top AS DOUBLE) <> floor(TRY_CAST(top AS DOUBLE))))) AS n_bad
    FROM f GROUP BY slice),
run AS (
    SELECT grid.s, strftime(grid.s, '%Y-%m-%d-%H') AS slice, coalesce(n_posts, 0) AS n_posts,
           CASE WHEN n_posts IS NULL THEN 'casts' WHEN coalesce(n_bad, 1) > 0 THEN 'push' END AS failed_step, n_rows
    FROM grid LEFT JOIN n ON n.s = grid.s LEFT JOIN pushed ON pushed.slice = strftime(grid.s, '%Y-%m-%d-%H')),
ok AS (SELECT * FROM run WHERE failed_step IS NULL),
ch AS (SELECT ok.slice, c.id, count(DISTINCT p.hash) AS n FROM ok JOIN p ON p.s = ok.s JOIN channels c ON c.url = p.url GROUP BY 1, 2),
cat AS (SELECT f.slice, CAST(CAST(f.cat AS DOUBLE) AS BIGINT) AS category, count(DISTINCT f.hash) AS n
        FROM f JOIN ok ON ok.slice = f.slice WHERE f.cat IS NOT NULL GROUP BY 1, 2),
added AS (
    SELECT slice, sum(n) AS n FROM (
        SELECT ch.slice, ch.n FROM ch JOIN scheduled_actions a ON a.count_channel = ch.id WHERE a.count_casts IS NOT NULL
        UNION ALL
        SELECT cat.slice, cat.n FROM cat JOIN scheduled_actions a ON a.count_category = cat.category WHERE a.count_casts IS NOT NULL)
    GROUP BY slice),
bot AS (SELECT strftime(p.s + INTERVAL 74 HOUR, '%Y-%m-%d-%H') AS slice, count(*) AS n
        FROM (SELECT DISTINCT hash, s FROM p WHERE fid = 4242) p JOIN bot_casts b ON b.cast_hash = p.hash GROUP BY 1)
SELECT run.slice, run.n_posts, run.failed_step,
       CASE WHEN run.failed_step IS NULL THEN run.n_rows ELSE 0 END AS published,
       coalesce((SELECT sum(n) FROM ch WHERE ch.slice = run.slice), 0)::BIGINT AS channel_casts,
       coalesce((SELECT sum(n) FROM cat WHERE cat.slice = run.slice), 0)::BIGINT AS category_casts,
       CASE WHEN run.failed_step IS NULL THEN coalesce(bot.n, 0) ELSE 0 END AS bot_measured,
       ((SELECT coalesce(sum(count_casts), 0) FROM scheduled_actions)
        + coalesce(sum(added.n) OVER (ORDER BY run.slice), 0))::BIGINT AS counter_total
FROM run LEFT JOIN added ON added.slice = run.slice LEFT JOIN bot ON bot.slice = run.slice
