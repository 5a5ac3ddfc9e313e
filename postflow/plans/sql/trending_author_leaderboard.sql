SELECT day, CAST(rank AS INTEGER) AS rank, fid, n_posts
FROM (SELECT CAST("timestamp" AS DATE) AS day, fid, count(*) AS n_posts,
             row_number() OVER (PARTITION BY CAST("timestamp" AS DATE) ORDER BY count(*) DESC, fid) AS rank
      FROM trending_casts GROUP BY 1, 2)
WHERE rank <= 10
