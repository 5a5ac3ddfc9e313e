WITH rows_ AS (
    SELECT 'posts' AS source, ts, ingested_at FROM posts
    UNION ALL SELECT 'reactions', ts, ingested_at FROM reactions),
s AS (SELECT source, ts, ingested_at, date_trunc('hour', ts) - to_hours(hour(ts) % 2) AS slice_start FROM rows_)
SELECT source, slice_start,
       CAST(count_if(ingested_at < (slice_start + INTERVAL 165 MINUTE) AT TIME ZONE 'UTC') AS BIGINT) AS on_time,
       CAST(count_if(ingested_at >= (slice_start + INTERVAL 165 MINUTE) AT TIME ZONE 'UTC') AS BIGINT) AS late,
       max(date_diff('microsecond', ts AT TIME ZONE 'UTC', ingested_at) / 3600000000.0) AS max_delay_hours
FROM s
GROUP BY 1, 2
