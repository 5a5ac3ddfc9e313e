WITH RECURSIVE p AS (SELECT DISTINCT hash, NULLIF(parent_hash, '<nil>') AS parent_hash FROM posts),
walk(hash, cur, depth) AS (
    SELECT hash, hash, 0 FROM p
    UNION ALL
    SELECT w.hash, q.hash, w.depth + 1
    FROM walk w JOIN p c ON c.hash = w.cur JOIN p q ON q.hash = c.parent_hash
),
last AS (SELECT hash, arg_max(cur, depth) AS root_hash, max(depth) AS depth FROM walk GROUP BY hash)
SELECT last.hash, root_hash, CAST(depth AS INTEGER) AS depth, r.parent_hash IS NULL AS complete
FROM last JOIN p r ON r.hash = last.root_hash
