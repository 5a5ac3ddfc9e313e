WITH l AS (SELECT * FROM post_labels
           QUALIFY row_number() OVER (PARTITION BY hash ORDER BY labeled_at DESC, (labeler <> 'human'), labeler) = 1),
p AS (SELECT DISTINCT hash, fid FROM posts),
a AS (SELECT p.fid, count(*) AS labelled, CAST(count_if(l.spam = 1) AS BIGINT) AS spam FROM p JOIN l USING (hash)
      GROUP BY p.fid HAVING count(*) >= 3)
SELECT fid, labelled, spam, spam / labelled AS share,
       CAST(row_number() OVER (ORDER BY spam / labelled DESC, labelled DESC, fid) AS INTEGER) AS rank
FROM a
