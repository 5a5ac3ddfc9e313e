WITH l AS (SELECT * FROM post_labels
           QUALIFY row_number() OVER (PARTITION BY hash ORDER BY labeled_at DESC, (labeler <> 'human'), labeler) = 1),
p AS (SELECT DISTINCT hash, ts FROM posts)
SELECT date_trunc('hour', ts) - to_hours(hour(ts) % 2) AS slice_start, count(*) AS n_posts,
       CAST(coalesce(count_if(l.labeler = 'human'), 0) AS BIGINT) AS human, CAST(coalesce(count_if(l.labeler LIKE 'model%'), 0) AS BIGINT) AS model,
       avg(CASE WHEN l.labeler = 'human' OR l.labeler LIKE 'model%' THEN CAST(l.spam = 1 AS DOUBLE) END) AS spam_share
FROM p LEFT JOIN l USING (hash)
GROUP BY 1
