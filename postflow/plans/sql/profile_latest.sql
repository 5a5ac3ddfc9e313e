SELECT fid, username, display_name, NULLIF(upper(trim(country_code)), '') AS country_code, follower_count,
       following_count, snapshot_at, n_snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY fid ORDER BY snapshot_at DESC, follower_count DESC, username) AS rn,
             count(*) OVER (PARTITION BY fid) AS n_snapshots
      FROM profiles)
WHERE rn = 1
