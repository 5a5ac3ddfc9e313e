SELECT CAST("timestamp" AS DATE) AS day, profile_country, count(*) AS n_posts, CAST(sum(likes_count) AS BIGINT) AS likes,
       count(DISTINCT fid) AS authors
FROM trending_casts
GROUP BY 1, 2
