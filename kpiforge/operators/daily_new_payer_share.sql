-- Distinct trial users over distinct payers per day with a trial.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH pay AS (
  SELECT user_payment_id, user_id, partner_id, CAST(payment_date AS DATE) AS day, is_trial
  FROM user_payments),
w AS (SELECT * FROM pay WHERE day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'),
d AS (
  SELECT day, count(*) FILTER (WHERE is_trial = 1) AS trial_rows,
         count(DISTINCT user_id) FILTER (WHERE is_trial = 1) AS new_payers,
         count(DISTINCT user_id) AS payers
  FROM w GROUP BY day)
SELECT day, new_payers, payers,
       CASE WHEN payers > 0 THEN round_even((100 * CAST(new_payers AS DOUBLE) / payers) * 100, 0) / 100 END AS share
FROM d WHERE trial_rows > 0
