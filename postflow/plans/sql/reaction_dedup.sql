SELECT target_hash, fid, reaction_type, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       min(ingested_at) AS first_ingested_at
FROM reactions
GROUP BY ALL
