-- Retention rates of the six month positions after each cohort's own, summed.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH u AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort
  FROM users WHERE created_at IS NOT NULL AND user_id IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS size FROM u GROUP BY cohort),
cr AS (SELECT cohort, size, row_number() OVER (ORDER BY cohort) - 1 AS i FROM sizes),
j AS (
  SELECT DISTINCT u.cohort, p.user_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS m
  FROM user_payments p JOIN u ON p.user_id = u.user_id),
act AS (SELECT cohort, m, count(DISTINCT user_id) AS n FROM j GROUP BY cohort, m),
months AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS jr FROM (SELECT DISTINCT m FROM act)),
life AS (
  SELECT cr.cohort, cr.i,
         coalesce(sum(CAST(act.n AS DOUBLE) / cr.size) FILTER (WHERE months.jr BETWEEN cr.i + 1 AND cr.i + 6), 0)
           AS paid_months
  FROM cr LEFT JOIN act ON act.cohort = cr.cohort LEFT JOIN months ON months.m = act.m
  GROUP BY cr.cohort, cr.i)
SELECT cohort, CAST(i AS INTEGER) AS cohort_rank, paid_months FROM life
