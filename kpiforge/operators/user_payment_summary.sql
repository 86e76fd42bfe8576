-- Per payer: cohort, first and last day, trials, paid rows, revenue.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH s AS (
  SELECT user_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS cohort
  FROM users WHERE created_at IS NOT NULL GROUP BY user_id)
SELECT p.user_id, s.cohort, min(CAST(p.payment_date AS DATE)) AS first_day, max(CAST(p.payment_date AS DATE)) AS last_day,
       count(*) FILTER (WHERE p.is_trial = 1) AS trials, count(*) FILTER (WHERE p.is_trial = 0) AS paid,
       299 * count(*) FILTER (WHERE p.is_trial = 0) AS revenue
FROM user_payments p LEFT JOIN s ON p.user_id = s.user_id
WHERE p.user_id IS NOT NULL
GROUP BY p.user_id, s.cohort
