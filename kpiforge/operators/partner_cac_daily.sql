-- Per (day, partner) of the trailing month: trial rows, (trial, contract) pairs and mean fee.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH t AS (
  SELECT CAST(payment_date AS DATE) AS day, partner_id, count(*) AS trials
  FROM user_payments
  WHERE is_trial = 1 AND CAST(payment_date AS DATE) BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'
  GROUP BY 1, 2),
c AS (SELECT partner_id, count(*) AS contracts, sum(commission) AS fee, count(commission) AS fee_n
      FROM partner_commission GROUP BY partner_id)
SELECT t.day, t.partner_id, t.trials, t.trials * coalesce(c.contracts, 0) AS pairs,
       CASE WHEN c.fee_n > 0 THEN round_even((c.fee / c.fee_n) * 100, 0) / 100 END AS cac
FROM t LEFT JOIN c ON t.partner_id = c.partner_id
