WITH p AS (
    SELECT DISTINCT hash, fid, ts, NULLIF(parent_hash, '<nil>') AS parent_hash,
           NULLIF(root_parent_url, '<nil>') AS channel
    FROM posts),
r AS (SELECT target_hash, count(*) AS n FROM (SELECT DISTINCT target_hash, fid, reaction_type FROM reactions) GROUP BY 1)
SELECT CAST(p.ts AS DATE) AS day, channel, count(*) AS n_posts, count(DISTINCT fid) AS n_authors,
       count(parent_hash) AS n_replies, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_reactions
FROM p LEFT JOIN r ON r.target_hash = p.hash
WHERE channel IS NOT NULL
GROUP BY 1, 2
