-- Trials, trial users, contracts and total commission per partner and month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH t AS (
  SELECT partner_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS trials,
         count(DISTINCT user_id) AS trial_users
  FROM user_payments WHERE is_trial = 1 GROUP BY 1, 2),
c AS (SELECT partner_id, count(*) AS contracts, sum(commission) AS fee, count(commission) AS fee_n
      FROM partner_commission GROUP BY partner_id)
SELECT t.partner_id, t.month, t.trials, t.trial_users, coalesce(c.contracts, 0) AS contracts,
       CASE WHEN c.fee_n > 0 THEN t.trials * c.fee END AS total_commission
FROM t LEFT JOIN c ON t.partner_id = c.partner_id
