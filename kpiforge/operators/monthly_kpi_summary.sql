-- Calendar-month payment and play counts side by side.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH p AS (
  SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
         count(*) FILTER (WHERE is_trial = 1) AS trials, count(*) FILTER (WHERE is_trial = 0) AS paid,
         count(DISTINCT user_id) AS payers
  FROM user_payments GROUP BY 1),
a AS (
  SELECT CAST(date_trunc('month', play_start) AS DATE) AS month, count(*) AS plays, count(DISTINCT user_id) AS viewers
  FROM user_activity GROUP BY 1)
SELECT coalesce(p.month, a.month) AS month, coalesce(p.trials, 0) AS trials, coalesce(p.paid, 0) AS paid,
       299 * coalesce(p.paid, 0) AS cash_in, coalesce(p.payers, 0) AS payers,
       coalesce(a.plays, 0) AS plays, coalesce(a.viewers, 0) AS viewers
FROM p FULL OUTER JOIN a ON p.month = a.month
