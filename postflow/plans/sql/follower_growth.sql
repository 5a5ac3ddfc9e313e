WITH s AS (
    SELECT fid,
           first_value(follower_count) OVER (PARTITION BY fid ORDER BY snapshot_at, follower_count DESC) AS first,
           first_value(follower_count) OVER (PARTITION BY fid ORDER BY snapshot_at DESC, follower_count DESC) AS last,
           min(snapshot_at) OVER (PARTITION BY fid) AS lo, max(snapshot_at) OVER (PARTITION BY fid) AS hi,
           count(DISTINCT snapshot_at) OVER (PARTITION BY fid) AS n
    FROM profiles)
SELECT DISTINCT fid, first, last, last - first AS change, date_diff('microsecond', lo, hi) / 86400000000.0 AS days
FROM s WHERE n >= 2
