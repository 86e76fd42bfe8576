-- Every cohort times every payment month seen, with ranks and rates.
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
months AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS jr FROM (SELECT DISTINCT m FROM act))
SELECT cr.cohort, months.m AS payment_month, CAST(cr.i AS INTEGER) AS cohort_rank, CAST(months.jr AS INTEGER) AS month_rank,
       CASE WHEN cr.cohort IN (SELECT cohort FROM act) THEN CAST(coalesce(act.n, 0) AS DOUBLE) / cr.size END AS rate
FROM cr CROSS JOIN months LEFT JOIN act ON act.cohort = cr.cohort AND act.m = months.m
