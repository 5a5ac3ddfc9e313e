SELECT strftime(date_trunc('hour', ts) - to_hours(hour(ts) % 2), '%Y-%m-%d-%H') AS slice, hash, fid, ts,
       NULLIF(text, '<nil>') AS text, NULLIF(parent_hash, '<nil>') AS parent_hash, NULLIF(parent_url, '<nil>') AS parent_url,
       NULLIF(root_parent_url, '<nil>') AS root_parent_url
FROM (SELECT DISTINCT hash, fid, ts, text, parent_hash, parent_url, root_parent_url FROM posts)
