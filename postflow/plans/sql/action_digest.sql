WITH t AS (SELECT max(ts) AS t FROM posts),
p AS (SELECT DISTINCT hash, NULLIF(root_parent_url, '<nil>') AS url FROM posts, t WHERE ts >= t.t - INTERVAL 24 HOUR AND ts < t.t),
f AS (SELECT slice, hash, NULLIF(fid, '') AS fid, NULLIF(category, '') AS cat, NULLIF(topic, '') AS top FROM feature_rows),
bad AS (
    SELECT DISTINCT slice FROM f
    WHERE fid IS NULL OR TRY_CAST(fid AS DOUBLE) IS NULL
       OR (cat IS NOT NULL AND (TRY_CAST(cat AS DOUBLE) IS NULL OR TRY_CAST(cat AS DOUBLE) <> floor(TRY_CAST(cat AS DOUBLE))))
       OR (top IS NOT NULL AND (TRY_CAST(top AS DOUBLE) IS NULL OR TRY_CAST(top AS DOUBLE) <> floor(TRY_CAST(top AS DOUBLE))))),
cat AS (SELECT DISTINCT hash, CAST(CAST(cat AS DOUBLE) AS BIGINT) AS category FROM f WHERE cat IS NOT NULL AND slice NOT IN (SELECT slice FROM bad)),
score AS (SELECT target_hash AS hash, count(*) AS score
          FROM (SELECT DISTINCT target_hash, fid, reaction_type FROM reactions, t WHERE ts < t.t) GROUP BY 1),
candidate AS (
    SELECT a.action_id, p.hash FROM scheduled_actions a JOIN channels c ON c.id = a.count_channel JOIN p ON p.url = c.url
    UNION
    SELECT a.action_id, p.hash FROM scheduled_actions a JOIN cat ON cat.category = a.count_category JOIN p ON p.hash = cat.hash),
ranked AS (
    SELECT action_id, CAST(row_number() OVER (PARTITION BY action_id ORDER BY coalesce(score, 0) DESC, hash) AS INT) AS rank, hash, coalesce(score, 0) AS score
    FROM candidate LEFT JOIN score USING (hash))
SELECT action_id, rank, hash, score FROM ranked WHERE rank <= 10
