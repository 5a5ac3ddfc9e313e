WITH c AS (SELECT CAST(ts AS DATE) AS day, target_hash,
                  count(DISTINCT CAST(fid AS VARCHAR) || ':' || CAST(reaction_type AS VARCHAR)) AS reactions
           FROM reactions GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, target_hash, reactions
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY reactions DESC, target_hash) AS rank FROM c)
WHERE rank <= 20
