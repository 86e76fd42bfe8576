-- Paid rows times 299 on D0 and D1.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH pay AS (
  SELECT user_payment_id, user_id, partner_id, CAST(payment_date AS DATE) AS day, is_trial
  FROM user_payments),
v AS (
  SELECT 'gross_cash_in' AS metric,
         CAST(299 * count(*) FILTER (WHERE is_trial = 0 AND day = DATE '2024-10-17') AS DOUBLE) AS current,
         CAST(299 * count(*) FILTER (WHERE is_trial = 0 AND day = DATE '2024-09-17') AS DOUBLE) AS previous
  FROM pay),
m AS (
  SELECT metric, current, previous,
         CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
              ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
  FROM v)
SELECT metric, current, previous, mom_index,
       CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
FROM m
