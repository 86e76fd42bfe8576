-- Trials per day in [D2, D1) against paid rows of those trial users per day in [D1, D0], by day of month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH pay AS (
  SELECT user_payment_id, user_id, partner_id, CAST(payment_date AS DATE) AS day, is_trial
  FROM user_payments),
tr AS (SELECT * FROM pay WHERE is_trial = 1 AND day >= DATE '2024-08-17' AND day < DATE '2024-09-17'),
t AS (SELECT day AS trial_day, count(*) AS trials FROM tr GROUP BY 1),
q AS (SELECT day AS paid_day, count(*) AS paid FROM pay
      WHERE is_trial = 0 AND day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17' AND user_id IN (SELECT user_id FROM tr WHERE user_id IS NOT NULL)
      GROUP BY 1)
SELECT trial_day, paid_day, trials, paid, round_even((CAST(paid AS DOUBLE) / trials) * 100, 0) / 100 AS conversion
FROM t JOIN q ON day(trial_day) = day(paid_day)
