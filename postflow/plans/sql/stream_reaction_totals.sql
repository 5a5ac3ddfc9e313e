SELECT target_hash, count(DISTINCT CASE WHEN reaction_type = 1 THEN fid END) AS likes,
       count(DISTINCT CASE WHEN reaction_type = 2 THEN fid END) AS recasts, max(ts) AS last_ts
FROM reactions
GROUP BY target_hash
