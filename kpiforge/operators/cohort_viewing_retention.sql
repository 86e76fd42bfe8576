-- Viewers, plays and share of cohort size per cohort and play month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH s AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort, count(*) AS size
           FROM users WHERE created_at IS NOT NULL GROUP BY 1),
g AS (
  SELECT CAST(date_trunc('month', u.created_at) AS DATE) AS cohort,
         CAST(date_trunc('month', a.play_start) AS DATE) AS play_month,
         count(DISTINCT a.user_id) AS viewers, count(*) AS plays
  FROM user_activity a JOIN users u ON a.user_id = u.user_id
  WHERE u.created_at IS NOT NULL GROUP BY 1, 2)
SELECT g.cohort, g.play_month, g.viewers, g.plays, CAST(g.viewers AS DOUBLE) / s.size AS share
FROM g JOIN s ON g.cohort = s.cohort
