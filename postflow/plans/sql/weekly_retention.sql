WITH active AS (
    SELECT DISTINCT fid, CAST(date_trunc('week', ts) AS DATE) AS week
    FROM (SELECT fid, ts FROM posts UNION ALL SELECT fid, ts FROM reactions)),
cohort AS (SELECT fid, min(week) AS cohort_week FROM active GROUP BY fid),
size AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS week_no, count(*) AS active, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS share
FROM active JOIN cohort USING (fid) JOIN size USING (cohort_week) GROUP BY cohort_week, week_no
