SELECT strftime(date_trunc('hour', ts) - to_hours(hour(ts) % 2), '%Y-%m-%d-%H') AS slice, hash, fid, ts,
       NULLIF(text, '<nil>') AS text, NULLIF(parent_hash, '<nil>') AS parent_hash, NULLIF(parent_url, '<nil>') AS parent_url,
       NULLIF(root_parent_url, '<nil>') AS root_parent_url, embeds, ingested_at
FROM (SELECT hash, any_value(fid) AS fid, any_value(ts) AS ts, any_value(text) AS text, any_value(parent_hash) AS parent_hash,
             any_value(parent_url) AS parent_url, any_value(root_parent_url) AS root_parent_url, any_value(embeds) AS embeds,
             min(ingested_at) AS ingested_at
      FROM posts GROUP BY hash)
